"""Conforming a DataFrame to a target table's schema by column and member name.

Spark's own struct cast goes by position, which silently swaps members whose order differs, and
``DataFrame.to`` refuses lossy casts such as text to number. :func:`conform` builds one projection
that matches top-level columns and struct members by name, recurses into arrays and maps, and turns
values that do not fit the target type into NULL (or raises, with ``strict=True``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.text import DECIMAL_NUMBER, strip_blanks

INTEGER_TEXT = r"^[+-]?[0-9]+$"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


class SchemaMismatch(ValueError):
    """The source and target column sets differ and neither dropping nor filling was asked for."""


def _find(fields: list[T.StructField], name: str, case_insensitive: bool) -> T.StructField | None:
    for f in fields:
        if f.name == name:
            return f
    if case_insensitive:
        for f in fields:
            if f.name.lower() == name.lower():
                return f
    return None


def _text_to(col: Column, target: T.DataType, strict: bool) -> Column:
    """Text to a numeric target: only plain numbers convert, blanks around them allowed."""
    trimmed = strip_blanks(col)
    pattern = INTEGER_TEXT if isinstance(target, _INTEGRAL) else DECIMAL_NUMBER
    if strict:
        return trimmed.cast(target)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(target))


def conform_column(col: Column, source: T.DataType, target: T.DataType,
                   case_insensitive: bool = True, strict: bool = False) -> Column:
    """An expression turning ``col`` of type ``source`` into ``target``, matching members by name."""
    if source == target:
        return col
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        members = []
        for tf in target.fields:
            sf = _find(source.fields, tf.name, case_insensitive)
            value = (F.lit(None).cast(tf.dataType) if sf is None
                     else conform_column(col.getField(sf.name), sf.dataType, tf.dataType, case_insensitive, strict))
            members.append(value.alias(tf.name))
        return F.when(col.isNotNull(), F.struct(*members))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(col, lambda e: conform_column(e, source.elementType, target.elementType,
                                                         case_insensitive, strict))
    if isinstance(target, T.MapType):
        if not isinstance(source, T.MapType):
            return F.lit(None).cast(target)
        keyed = F.transform_keys(col, lambda k, v: conform_column(k, source.keyType, target.keyType,
                                                                  case_insensitive, strict))
        return F.transform_values(keyed, lambda k, v: conform_column(v, source.valueType, target.valueType,
                                                                     case_insensitive, strict))
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL + _FRACTIONAL):
        return _text_to(col, target, strict)
    return col.cast(target) if strict else col.try_cast(target)


def conform(df: DataFrame, target: T.StructType, case_insensitive: bool = True,
            on_extra: str = "error", on_missing: str = "error", strict: bool = False) -> DataFrame:
    """``df`` projected onto ``target``: target column order, names and types.

    ``on_extra``: 'error' or 'drop' for source columns the target lacks. ``on_missing``: 'error'
    or 'null' for target columns the source lacks. Without ``strict``, values that do not fit their
    target type become NULL; with it, the first such value fails the job.
    """
    if on_extra not in ("error", "drop") or on_missing not in ("error", "null"):
        raise ValueError("on_extra must be 'error' or 'drop'; on_missing 'error' or 'null'")
    source = df.schema
    matched = {}
    for tf in target.fields:
        sf = _find(source.fields, tf.name, case_insensitive)
        if sf is None and on_missing == "error":
            raise SchemaMismatch(f"column {tf.name!r} of the target is missing from the source")
        matched[tf.name] = sf
    used = {sf.name for sf in matched.values() if sf is not None}
    extra = [f.name for f in source.fields if f.name not in used]
    if extra and on_extra == "error":
        raise SchemaMismatch(f"source columns not in the target: {extra}")
    cols = []
    for tf in target.fields:
        sf = matched[tf.name]
        if sf is None:
            cols.append(F.lit(None).cast(tf.dataType).alias(tf.name))
        else:
            cols.append(conform_column(F.col(f"`{sf.name}`"), sf.dataType, tf.dataType,
                                       case_insensitive, strict).alias(tf.name))
    return df.select(*cols)
