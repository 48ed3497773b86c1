"""The user-profile export: its declared layout and parsing of JSON Lines text.

The export arrives as JSON Lines files; in the mart each line is a row of ``profile_lines``
(``line_id``, ``source_path``, ``line``). Parsing follows the JSON reader's permissive rules:

* a line holding one object gives one record, a top-level array of objects one record per element;
* blank (empty or whitespace-only) lines give no record;
* a line that is not valid JSON, or not an object or array of objects, gives one all-NULL record;
* unknown keys (also keys differing only in case) are ignored, missing keys are NULL;
* a value of the wrong type is NULL, and inside an array element only that member is NULL;
* a non-string JSON value in a string field keeps its JSON text.

All of it is ``from_json`` and ``try_parse_json`` inside the JVM; no Python touches a row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.paths import label_by_rules
from martkit.functions.text import is_blank

# The declared layout of one exported profile: 27 nullable fields in this order. Nested members
# without a type are strings. 'career' is the carrier field, spelled as the export spells it, and
# 'in_control' is a boolean for campaigns but text for canvases.
_S, _L, _B, _D = T.StringType(), T.LongType(), T.BooleanType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType] | str) -> T.StructType:
    return T.StructType([T.StructField(f, _S) if isinstance(f, str) else T.StructField(f[0], f[1])
                         for f in fields])


PROFILE_LAYOUT = _struct(
    ("apps", T.ArrayType(_struct("first_used", "last_used", "name", "platform", ("sessions", _L),
                                 "version"))),
    "system_id",
    ("campaigns_received", T.ArrayType(_struct(
        "api_campaign_id", ("converted", _B),
        ("engaged", _struct(("clicked_email", _B), ("clicked_triggered_in_app_message", _B),
                            ("opened_email", _B), ("open_push", _B))),
        ("in_control", _B), "last_received", "name", "variation_api_id", "variation_name"))),
    ("canvases_received", T.ArrayType(_struct(
        "api_canvas_id", "in_control", ("is_in_control", _B), "last_entered",
        "last_entered_control_at", "last_exited", "last_received_message", "name",
        ("steps_received", T.ArrayType(_struct("api_canvas_step_id", "last_received", "name"))),
        "variation_name"))),
    "country",
    "created_at",
    ("custom_attributes", _struct(
        "active_flag", "date_created", "email_deliverability_status", "email_permission_status",
        "is_corporate", "last_email_click_date", "last_email_delivered_date", "last_email_open_date",
        "last_order_date", "responsys_last_open_date", "source_first", "source_recent", "zip_code")),
    ("custom_events", T.ArrayType(_struct(("count", _L), "first", "last", "name"))),
    ("devices", T.ArrayType(_struct("ad_tracking_enabled", "career", "device_id", "idfa", "idfv",
                                    "model", "os"))),
    "email",
    "email_subscribe",
    "email_unsubscribed_at",
    "external_id",
    "first_name",
    "gender",
    "language",
    "last_name",
    ("purchases", T.ArrayType(_struct(("count", _L), "first", "last", "name"))),
    "push_opted_in_at",
    "push_subscribe",
    ("push_tokens", T.ArrayType(_struct("app", "device_id", ("notifications_enabled", _B),
                                        "platform", "token"))),
    "push_unsubscribed_at",
    ("random_bucket", _L),
    "time_zone",
    ("total_revenue", _D),
    "uninstalled_at",
    ("user_aliases", T.ArrayType(_struct("alias_label", "alias_name"))),
)
PROFILE_FIELDS: list[str] = PROFILE_LAYOUT.fieldNames()

# The stored profile table: the layout, then the brand label.
PROFILE_TABLE: T.StructType = T.StructType(list(PROFILE_LAYOUT.fields) + [T.StructField("brand", T.StringType())])


ALLOW_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _first_char(line: Column) -> Column:
    return F.substring(F.regexp_replace(line, r"^\s+", ""), 1, 1)


def is_json_container(line: Column) -> Column:
    """Whether a line is exactly one JSON object or array, with no text after it.

    Put between brackets, such a line reads as a list of one element. Repeated keys are allowed.
    """
    one = F.size(F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>")) == 1
    ends = F.concat(_first_char(line), F.substring(F.regexp_replace(line, r"\s+$", ""), -1, 1))
    return F.coalesce(one & ends.isin("{}", "[]"), F.lit(False))


def _record_candidates(line: Column, layout: T.StructType | str) -> Column:
    """array<layout> of the records a line holds (empty for a blank line).

    Text that is not valid JSON gives one all-NULL record. The JSON reader alone would keep the
    fields it read before the point where a truncated line breaks off inside a nested array.
    """
    as_array = F.from_json(line, f"ARRAY<{layout}>" if isinstance(layout, str) else T.ArrayType(layout))
    as_object = F.from_json(line, layout)
    nothing = F.from_json(F.lit("{}"), layout)
    return (F.when(is_blank(line), F.array())
            .when(~is_json_container(line), F.array(nothing))
            .when(_first_char(line) == "[", F.coalesce(as_array, F.array(as_object)))
            .otherwise(F.array(as_object)))


def parse_profile_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_path",),
                        layout: T.StructType | str = PROFILE_LAYOUT, with_position: bool = False) -> DataFrame:
    """One row per parsed record: the ``keep`` columns of its line, then the layout's fields.

    With ``with_position`` a ``record_pos`` column gives the record's 0-based position in its line
    (0 for object lines), for ordering records of one top-level array.
    """
    rec = _record_candidates(F.col(line_col), layout)
    if with_position:
        exploded = lines.select(*keep, F.posexplode(rec).alias("record_pos", "_r"))
        return exploded.select(*keep, "record_pos", "_r.*")
    return lines.select(*keep, F.explode(rec).alias("_r")).select(*keep, "_r.*")


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT<")


def json_shape(line: Column) -> Column:
    """'blank', 'object', 'object_array' or 'corrupt' for one line of text.

    A line is corrupt when it is not blank and is not a JSON object or an array of JSON objects.
    Valid JSON starting with '{' is an object, so only array lines have their elements inspected.
    """
    elements = F.from_json(line, "array<string>")
    objects = F.coalesce(F.forall(F.try_variant_get(F.try_parse_json(line), "$", "array<variant>"), _is_object),
                         F.forall(elements, lambda e: e.startswith("{")), F.lit(False))  # repeated keys have no variant
    return (F.when(is_blank(line), F.lit("blank"))
            .when(~is_json_container(line), F.lit("corrupt"))
            .when(_first_char(line) == "{", F.lit("object"))
            .when(objects, F.lit("object_array"))
            .otherwise(F.lit("corrupt")))


def json_objects(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_path",)) -> DataFrame:
    """One row per JSON object record of the lines, as a VARIANT column ``obj``.

    Object lines give their object, arrays their object elements; other lines give nothing. Of keys that
    an object repeats the last counts, which Spark allows only by a session setting; it is turned on here.
    """
    lines.sparkSession.conf.set(ALLOW_REPEATED_KEYS, "true")
    parsed = F.try_parse_json(F.col(line_col))
    first = _first_char(F.col(line_col))
    objs = (F.when(parsed.isNull(), F.array())
            .when(first == "{", F.array(parsed))
            .when(first == "[", F.filter(F.variant_get(parsed, "$", "array<variant>"), _is_object))
            .otherwise(F.array()))
    return lines.select(*keep, F.explode(objs).alias("obj"))


def with_brand(records: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Add the ``brand`` label from the source path by the export's ordered substring rules."""
    return records.withColumn("brand", label_by_rules(F.col(path_col)))


def size_or_null(col: Column) -> Column:
    """Element count of an array, NULL elements counted; NULL for a NULL array."""
    return F.when(col.isNotNull(), F.size(col)).cast("int")


def profile_summary_columns(records: DataFrame) -> list[Column]:
    """The compact view of parsed profiles used by the ingest reports."""
    return [F.col("external_id"), F.col("email"), F.col("created_at"), F.col("random_bucket"),
            F.col("total_revenue"), F.col("custom_attributes.zip_code").alias("zip_code"),
            size_or_null(F.col("campaigns_received")).alias("n_campaigns"),
            size_or_null(F.col("custom_events")).alias("n_events")]


# Declared members of custom_attributes, the only object field whose unknown members are reported.
CUSTOM_ATTRIBUTE_FIELDS: list[str] = PROFILE_LAYOUT["custom_attributes"].dataType.fieldNames()


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _json_type(schema: Column) -> Column:
    """The JSON type named by a variant schema string (NULL for JSON null or an absent value)."""
    return (F.when(schema.isNull() | (schema == "VOID"), F.lit(None).cast("string"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("ARRAY<"), F.lit("array"))
            .when(schema.startswith("OBJECT<"), F.lit("object"))
            .otherwise(F.lit("number")))


def _integral(schema: Column) -> Column:
    """An integer literal that fits a bigint: what the layout's bigint fields accept.

    '1.0' is stored as DECIMAL(1,0) and integers beyond the bigint range as DECIMAL(p,0); the
    parser rejects both for a bigint field, so neither counts as integral here.
    """
    return schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def unknown_keys(objs: DataFrame, obj_col: str = "obj") -> DataFrame:
    """One row (``key_path``) per record and key the layout does not declare.

    Top-level keys are compared with the 27 layout fields, case-sensitively; members of an object
    ``custom_attributes`` with its 13 declared members and reported as ``custom_attributes.<key>``.
    """
    m = _as_map(F.col(obj_col))
    top = F.filter(F.map_keys(m), lambda k: ~k.isin(PROFILE_FIELDS))
    ca = m.getItem("custom_attributes")
    ca_keys = F.when(F.schema_of_variant(ca).startswith("OBJECT<"), F.map_keys(_as_map(ca))) \
        .otherwise(F.array().cast("array<string>"))
    inner = F.transform(F.filter(ca_keys, lambda k: ~k.isin(CUSTOM_ATTRIBUTE_FIELDS)),
                        lambda k: F.concat(F.lit("custom_attributes."), k))
    paths = F.array_distinct(F.concat(top, inner))
    return objs.select(F.explode(paths).alias("key_path"))


def type_mismatches(objs: DataFrame, obj_col: str = "obj") -> DataFrame:
    """One row (field, json_type) per record and layout field whose non-NULL value has a JSON
    type the layout's type cannot hold. String fields never mismatch.

    Each field's value is fetched and its type described once, in its own projection, so the
    nested value is walked a single time however many rules look at its type.
    """
    typed = [f for f in PROFILE_LAYOUT.fields if not isinstance(f.dataType, T.StringType)]
    schemas = objs.select(*[F.schema_of_variant(F.variant_get(F.col(obj_col), f"$.{f.name}", "variant"))
                            .alias(f.name) for f in typed])
    checks = []
    for field in typed:
        s, t = F.col(field.name), field.dataType
        jt = _json_type(s)
        if isinstance(t, T.ArrayType):
            bad = jt != "array"
        elif isinstance(t, T.StructType):
            bad = jt != "object"
        elif isinstance(t, T.LongType):
            bad = (jt != "number") | ~_integral(s)
        elif isinstance(t, T.DoubleType):
            bad = jt != "number"
        elif isinstance(t, T.BooleanType):
            bad = jt != "boolean"
        else:
            continue
        checks.append(F.when(jt.isNotNull() & bad, F.struct(F.lit(field.name).alias("field"), jt.alias("json_type"))))
    found = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return schemas.select(F.explode(found).alias("c")).select("c.field", "c.json_type")


def infer_layout(lines: DataFrame, line_col: str = "line") -> str:
    """A layout (as a type string for ``from_json``) merged from every record of the batch.

    The merge runs as a distributed aggregate; only the merged type string reaches the driver.
    Conflicting or untyped values are read as text, decimals as doubles.
    """
    objs = json_objects(lines, line_col, keep=())
    row = objs.agg(F.schema_of_variant_agg("obj").alias("s")).first()
    merged = row["s"] if row is not None and row["s"] else "OBJECT<>"
    ddl = merged.replace("OBJECT<", "STRUCT<")
    ddl = re.sub(r"\bDECIMAL\(\d+,\d+\)", "DOUBLE", ddl)
    return re.sub(r"\b(VOID|VARIANT)\b", "STRING", ddl)


def distinct_names(kind: T.DataType) -> T.DataType:
    """The type with struct members renamed so that no two of a struct differ only in case.

    A name in lower case stays as it is; the others get the first free suffix ``_2``, ``_3``, ...
    """
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(distinct_names(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    taken, names = {f.name.lower() for f in kind.fields}, {}
    seen: set[str] = set()
    for original in sorted(kind.fieldNames(), key=lambda n: (n != n.lower(), n)):
        name, number = original, 2
        while name.lower() in seen or (name != original and name.lower() in taken):
            name, number = f"{original}_{number}", number + 1
        seen.add(name.lower())
        names[original] = name
    fields = [T.StructField(names[f.name], distinct_names(f.dataType)) for f in kind.fields]
    return T.StructType(fields)


def parse_inferred(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_path",)) -> DataFrame:
    """Records of the lines in the layout inferred from all of them; no key is lost.

    Keys that differ only in case become separate columns (see :func:`distinct_names`), so the
    result can be selected from and written.
    """
    layout = infer_layout(lines, line_col)
    parsed = lines.select(*keep, F.explode(_record_candidates(F.col(line_col), layout)).alias("_r"))
    return parsed.withColumn("_r", F.col("_r").cast(distinct_names(parsed.schema["_r"].dataType))).select(*keep, "_r.*")


def read_profile_lines(spark, paths: str | list[str], path_column: str = "source_path", recursive: bool = True) -> DataFrame:
    """The lines of export files, with each line's file URI (decoded) in ``path_column``."""
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    text = reader.text(paths if isinstance(paths, list) else [paths])
    return text.select(F.col("value").alias("line"), F.url_decode(F.col("_metadata.file_path")).alias(path_column))


def with_export_date(records: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Add ``dt``, the date of the export's ``dt=YYYY-MM-DD`` folder in the source path."""
    text = F.regexp_extract(F.col(path_col), r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return records.withColumn("dt", F.when(text != "", F.try_to_date(text, "yyyy-MM-dd")))


def latest_per_key(records: DataFrame, key: str = "external_id",
                   order: tuple[str, ...] = ("dt", "line_id", "record_pos")) -> DataFrame:
    """The last record per non-NULL key by ``order`` (later export, then later line and position).

    ``max_by`` is a partial aggregate, so a key holding many records is reduced on the map side
    instead of being sorted whole in one task, as a ranking window would.
    """
    payload = [c for c in records.columns if c != key]
    keyed = records.where(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
    return latest.select(key, *[F.col("_latest")[c].alias(c) for c in payload])


def read_profile_files(spark, paths: str | list[str], layout: T.StructType | str = PROFILE_LAYOUT,
                       path_column: str = "source_path", recursive: bool = True) -> DataFrame:
    """Read JSON Lines export files with the declared layout, one row per record.

    The files are read as text and parsed by :func:`parse_profile_lines`, so files and the
    ``profile_lines`` table give the same records. ``path_column`` holds each record's file URI
    (decoded), taken from the scan's file metadata.
    """
    return parse_profile_lines(read_profile_lines(spark, paths, path_column, recursive), keep=(path_column,), layout=layout)
