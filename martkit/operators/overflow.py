"""Fitting drifting JSON records onto a fixed table, keeping every unmapped value as JSON.

Records arrive as JSON objects whose keys change from batch to batch. :func:`fit_to_target` maps
each record onto the target table in a single projection over a VARIANT form of the record:

* a target column takes the record's top-level value of the same (case-sensitive) name, as text,
  even when that value is JSON null;
* otherwise a member of the ``custom_attributes`` object of that name fills it ("promotion");
  timestamp columns parse ISO-8601 text, and a NULL or absent value becomes the epoch if any record of
  the batch has that attribute, even as null;
* ``user_aliases`` becomes JSON text of its non-empty list when the target has such a column;
* every other non-NULL top-level value lands in the overflow column as one JSON object, with
  ``custom_attributes`` reduced to its unmapped non-NULL members and ``custom_events`` elements
  reduced to name, first and last.

Nothing leaves the JVM. For each timestamp column, an existence test or, for several batches at once, an
aggregate of one row a batch finds out whether the batch has the attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.timestamps import parse_iso_or_epoch, parse_iso_timestamp

ATTRIBUTES = "custom_attributes"
EVENTS = "custom_events"
ALIASES = "user_aliases"
EVENT_MEMBERS = ("name", "first", "last")
ALIAS_MEMBERS = ("alias_label", "alias_name")


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted, anything else as JSON; JSON null is NULL."""
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def _typed(text: Column, target: T.DataType) -> Column:
    if isinstance(target, T.StringType):
        return text
    if isinstance(target, T.TimestampType):
        return parse_iso_timestamp(text)
    return text.try_cast(target)


def _member_struct(v: Column, members: tuple[str, ...]) -> Column:
    """An object of exactly ``members`` (missing ones as null); NULL for a JSON null element."""
    m = _as_map(v)
    fields = [m.getItem(name).alias(name) for name in members]
    return F.when(F.is_variant_null(v), F.lit(None)).otherwise(F.to_variant_object(F.struct(*fields)))


def _known_attributes(staged: DataFrame, names: list[str], by_batch: bool) -> tuple[DataFrame, dict[str, Column]]:
    """Whether each record's batch has the named attributes, as columns of the returned frame."""
    has = {n: F.coalesce(F.map_contains_key("_attrs", n), F.lit(False)) for n in names}
    if not by_batch or not names:
        return staged, {n: F.lit(not staged.where(found).isEmpty()) for n, found in has.items()}
    seen = staged.groupBy(F.col("_batch").alias("_of")).agg(*[F.max(found).alias(f"_seen_{n}") for n, found in has.items()])
    joined = staged.join(F.broadcast(seen), F.col("_batch").eqNullSafe(F.col("_of")))  # one row a batch
    return joined, {n: F.col(f"_seen_{n}") for n in names}


def fit_to_target(objects: DataFrame, target: T.StructType, obj_col: str = "obj",
                  overflow: str | None = "data_json", batch: str | None = None) -> DataFrame:
    """Map VARIANT records (one JSON object per row in ``obj_col``) onto ``target``.

    All records are one batch unless ``batch`` names a column that tells batches apart; it is then kept
    as the first column. A promoted timestamp that is null or absent becomes the epoch in batches that
    know the attribute and stays NULL in others. Columns come out in the target's order and types. The
    record is turned into a map once, and each value's text once, in staged projections, so no conversion
    is repeated for every column that uses it.
    """
    names = target.fieldNames()
    if overflow is not None and overflow not in names:
        raise ValueError(f"the target has no overflow column {overflow!r}; pass overflow=None to drop leftovers")
    mapped = [n for n in names if n != overflow]
    plain = [f for f in target.fields if f.name not in (overflow, ALIASES)]

    kept = [] if batch is None else [F.col(batch).alias("_batch")]
    staged = objects.select(*kept, _as_map(F.col(obj_col)).alias("_rec"))
    kept = kept and ["_batch"]
    staged = staged.select(*kept, "_rec", _as_map(F.col("_rec").getItem(ATTRIBUTES)).alias("_attrs"),
                           _as_array(F.col("_rec").getItem(ALIASES)).alias("_aliases"))
    staged, known = _known_attributes(staged, [f.name for f in plain if isinstance(f.dataType, T.TimestampType)], bool(kept))
    texts = []
    for f in plain:
        texts += [F.coalesce(F.map_contains_key("_rec", f.name), F.lit(False)).alias(f"_has_{f.name}"),
                  variant_text(F.col("_rec").getItem(f.name)).alias(f"_top_{f.name}"),
                  variant_text(F.col("_attrs").getItem(f.name)).alias(f"_attr_{f.name}")]
    staged = staged.select(*kept, "_rec", "_attrs", "_aliases", *texts, *[flag.alias(f"_known_{n}") for n, flag in known.items()])

    cols = {}
    for f in plain:
        name, dtype = f.name, f.dataType
        promoted_text = F.col(f"_attr_{name}")
        if isinstance(dtype, T.TimestampType):
            promoted = F.when(F.col(f"_known_{name}"), parse_iso_or_epoch(promoted_text))
        else:
            promoted = _typed(promoted_text, dtype)
        value = F.when(F.col(f"_has_{name}"), _typed(F.col(f"_top_{name}"), dtype)).otherwise(promoted)
        cols[name] = value.cast(dtype).alias(name)
    aliases = F.col("_aliases")
    alias_items = F.transform(aliases, lambda a: _member_struct(a, ALIAS_MEMBERS))
    if ALIASES in names:
        cols[ALIASES] = F.when(F.size(aliases) > 0, F.to_json(F.to_variant_object(alias_items))).alias(ALIASES)

    if overflow is not None:
        rec, attrs = F.col("_rec"), F.col("_attrs")
        special = {ATTRIBUTES, EVENTS, ALIASES}
        rest = F.map_filter(rec, lambda k, v: ~k.isin(mapped + sorted(special)) & ~F.is_variant_null(v))
        leftover_attrs = F.coalesce(
            F.map_filter(attrs, lambda k, v: ~k.isin(mapped) & ~F.is_variant_null(v)),
            F.create_map().cast("map<string,variant>"))
        pieces = [rest, F.create_map(F.lit(ATTRIBUTES), F.to_variant_object(leftover_attrs))]
        events = rec.getItem(EVENTS)
        has_events = events.isNotNull() & ~F.is_variant_null(events)
        reshaped = F.coalesce(
            F.to_variant_object(F.transform(_as_array(events), lambda e: _member_struct(e, EVENT_MEMBERS))),
            events)
        pieces.append(F.when(has_events, F.create_map(F.lit(EVENTS), reshaped))
                      .otherwise(F.create_map().cast("map<string,variant>")))
        if ALIASES not in names:
            pieces.append(F.when(F.size(aliases) > 0, F.create_map(F.lit(ALIASES), F.to_variant_object(alias_items)))
                          .otherwise(F.create_map().cast("map<string,variant>")))
        cols[overflow] = F.to_json(F.map_concat(*pieces)).alias(overflow)
    return staged.select(*[F.col(c).alias(batch) for c in kept], *[cols[n] for n in names])
