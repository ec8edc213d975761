"""SQL expressions for reading schemaless JSON with Spark's VARIANT type."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Randomly generated so that input data cannot collide with it.
_END_SENTINEL = uuid.uuid4().hex


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON object key instead of rejecting the input.

    Spark reads this setting at execution time, so it must stay set.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def array_elements(text: str) -> str:
    """Parse a string that is exactly one JSON array into its elements; otherwise return null.

    The parser ignores trailing content after the first value. To detect it, the input is wrapped
    in an outer array with a sentinel appended, and is valid only if the sentinel is the second item.
    """
    parsed = f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""
    is_valid = f"try_variant_get(list, '$[1]', 'string') = '{_END_SENTINEL}'"
    elements = "try_variant_get(list, '$[0]', 'array<variant>')"
    return f"transform(array({parsed}), list -> if({is_valid}, {elements}, null))[0]"


def shorten_long_numbers(text: str) -> str:
    """Truncate very long JSON numbers, which the parser would reject. This changes their values."""
    return (
        rf"regexp_replace({text}, r'({_JSON_STRING_PATTERN})|(\d{{40}})\d++', '$1$2')"
    )


def members(value: str) -> str:
    """Return an object's members as an array of ``key``/``value`` structs; null for non-objects."""
    return f"map_entries(try_cast({value} as map<string, variant>))"


def json_type(value: str) -> str:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null if missing."""
    return f"""decode(substring_index(schema_of_variant({value}), '<', 1),
        'OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean',
        'VOID', 'null', null, null, 'number')"""


def extract_string(value: str, path: str) -> str:
    """Extract the string or number at a path such as ``movie.title`` as a string; else null."""
    text = f"try_variant_get({value}, '$.{path}', 'string')"
    return f"{nullify_non_scalars(f'array({text})', value, [path])}[0]"


def string_struct_type(paths: Iterable[str]) -> str:
    """Build a struct type with a string field at each path. Mismatched values cast to null."""
    subpaths_by_field = defaultdict(list)
    for name, _, subpath in (path.partition(".") for path in paths):
        subpaths_by_field[name].append(subpath)
    field_types = (
        string_struct_type(subpaths) if all(subpaths) else "string"
        for subpaths in subpaths_by_field.values()
    )
    return f"struct<{', '.join(f'`{name}` {field_type}' for name, field_type in zip(subpaths_by_field, field_types))}>"


def nullify_non_scalars(strings: str, value: str, paths: Iterable[str]) -> str:
    """Null out the ``strings`` whose path in ``value`` holds an object, array or boolean.

    These cast to JSON text, so types are checked only when one of the strings looks like JSON.
    """
    looks_like_json = (
        rf"concat_ws('\n', '', {strings}, '') rlike r'\n([\[{{]|true\n|false\n)'"
    )
    json_paths = ", ".join(f"'$.{path}'" for path in paths)
    is_scalar = (
        f"{json_type(f'try_variant_get({value}, path)')} in ('string', 'number')"
    )
    scalars_only = f"zip_with({strings}, array({json_paths}), (text, path) -> if({is_scalar}, text, null))"
    return f"if({looks_like_json}, {scalars_only}, {strings})"
