"""Tab-separated table dumps that encode null as a sentinel string.

Backslashes, tabs and line breaks inside a value are escaped, so every row is one line and
large files are splittable, unlike quoted multi-line CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

NULL_SENTINEL = "None"

_BACKSLASH = "\\"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def write_dump(df: DataFrame, path: str, null_sentinel: str = NULL_SENTINEL) -> None:
    """Write a DataFrame of scalar columns as text files in a new directory."""
    fields = [
        _escape(col(name)) if data_type == "string" else col(name).cast("string")
        for name, data_type in df.dtypes
    ]
    df.select(array_join(array(*fields), "\t", null_sentinel)).write.text(path)


def read_dump(
    spark: SparkSession, path: str, schema: str, null_sentinel: str = NULL_SENTINEL
) -> DataFrame:
    """Read a dump with the given schema. A line with too few or too many fields is an error."""
    target_schema = StructType.fromDDL(schema)
    parts = split("value", "\t")
    error_message = concat(
        lit(f"expected {len(target_schema)} fields in dump line: "), "value"
    )
    lines = spark.read.text(path).select(
        when(size(parts) == len(target_schema), parts)
        .otherwise(raise_error(error_message))
        .alias("parts")
    )
    columns = []
    for index, field in enumerate(target_schema):
        text = sentinel_to_null(lines["parts"][index], null_sentinel)
        value = (
            _unescape(text)
            if field.dataType == StringType()
            else text.cast(field.dataType)
        )
        columns.append(value.alias(field.name))
    return lines.select(columns)


def sentinel_to_null(text: Column, null_sentinel: str = NULL_SENTINEL) -> Column:
    """Replace values that exactly match ``null_sentinel`` with null."""
    return nullif(text, lit(null_sentinel))


def _escape(text: Column) -> Column:
    for char, escaped in {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    # Split on escaped backslashes first so that one followed by "t" is not decoded as a tab.
    unescaped = array_join(
        transform(split(text, r"\\\\"), unescape_segment), _BACKSLASH
    )
    return when(text.contains(_BACKSLASH), unescaped).otherwise(text)
