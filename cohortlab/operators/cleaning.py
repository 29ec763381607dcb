"""Projections, type clean-up and row filters.

All functions are schema-driven ``select``/``filter`` steps, so they fuse into
the scan's whole-stage codegen and let Catalyst push predicates down.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.text import python_float_text

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_time_name(name: str) -> bool:
    """Columns whose name mentions a time or a date are treated as times."""
    low = name.lower()
    return "time" in low or "date" in low


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name`` in any letter case, or None."""
    low = name.lower()
    return next((c for c in df.columns if c.lower() == low), None)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a deny list; names absent from ``df`` and repeats are ignored."""
    present = [c for c in dict.fromkeys(cols) if c in df.columns]
    return df.drop(*present) if present else df


def normalize_types(
    df: DataFrame,
    string_fill: str | None = "None",
    integer_fill: int | None = 0,
    keep_nulls: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls of non-time columns the way exported tables are cleaned.

    Null integers become ``integer_fill`` and null strings ``string_fill``.
    Doubles keep null and NaN, booleans keep null, and columns whose name
    mentions a time or date are left alone. Passing ``None`` for a fill keeps
    those nulls. ``keep_nulls`` names columns never filled (such as keys).
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in keep_nulls or is_time_name(field.name):
            cols.append(c)
        elif isinstance(field.dataType, _INTEGRAL) and integer_fill is not None:
            cols.append(F.coalesce(c, F.lit(integer_fill).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType) and string_fill is not None:
            cols.append(F.coalesce(c, F.lit(string_fill)).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def coerce_timestamps(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Convert time-named text, date and timestamp columns to ``timestamp_ntz``.

    Unparseable values become null, never a zero time. Numeric columns are
    left alone even when their name mentions a time. ``cols`` overrides the
    name rule.
    """
    targets = set(cols) if cols is not None else {f.name for f in df.schema.fields if is_time_name(f.name)}
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in targets and isinstance(field.dataType, (T.StringType, T.DateType, T.TimestampType)):
            out.append(c.try_cast("timestamp_ntz").alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse the named columns as doubles; bad values become null."""
    return df.select(*[F.col(c).try_cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])


def canonicalize_keys(df: DataFrame, key: str = "study_id") -> DataFrame:
    """Re-emit the ``key`` column, found whatever its case, once, lower-cased, last."""
    found = find_column(df, key)
    if found is None:
        return df
    return df.select(*[c for c in df.columns if c != found], F.col(found).alias(key))


_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_event_mask(text: str = "value", number: str = "valuenum", mode: str = "text") -> Column:
    """Rows whose text value and numeric value agree.

    ``mode="text"``: the text is exactly the number's shortest round-trip
    spelling (``"83.0"`` matches 83.0, ``"83"`` does not). ``mode="numeric"``:
    the trimmed text reads as a decimal equal to the number (``" 83 "``
    matches). Null or NaN numbers never match.
    """
    n = F.col(number)
    has_number = n.isNotNull() & ~F.isnan(n)
    if mode == "text":
        return has_number & (F.col(text) == python_float_text(n))
    if mode == "numeric":
        trimmed = F.trim(F.col(text))
        return has_number & trimmed.rlike(_DECIMAL_TEXT) & (trimmed.try_cast("double") == n)
    raise ValueError(f"unknown mode {mode!r}")


def filter_numeric_events(df: DataFrame, text: str = "value", number: str = "valuenum", mode: str = "text") -> DataFrame:
    """Keep rows whose text equals their number (see ``numeric_event_mask``); drop the text."""
    return df.filter(numeric_event_mask(text, number, mode)).drop(text)


def recode_labels(df: DataFrame, col: str, uncertain: float = 1.0, missing: float = 0.0, out: str | None = None) -> DataFrame:
    """Uncertain (-1) becomes ``uncertain``, null or NaN becomes ``missing``; other values stay."""
    c = F.col(col)
    value = F.when(c == -1.0, F.lit(uncertain)).when(c.isNull() | F.isnan(c), F.lit(missing)).otherwise(c)
    return df.withColumn(out or col, value.cast("double"))


def valid_anchors(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop anchor rows with a null in any required column."""
    return df.dropna(subset=list(required))


def lookup_codes(dictionary: DataFrame, labels: Sequence[str], label_col: str = "label", key: str = "itemid") -> DataFrame:
    """Dictionary rows whose label is exactly one of ``labels`` (case and spaces matter).

    Kept as a DataFrame so callers semi-join against it; no match gives an
    empty frame, which makes every downstream label 0.
    """
    return dictionary.filter(F.col(label_col).isin(list(labels))).select(key, label_col)
