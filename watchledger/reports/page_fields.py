"""Schema profiling for the tracker's pages, with no assumptions about their fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from watchledger.functions import variants
from watchledger.operators.skew import lookup
from watchledger.reconcile.history import repartition_small_input
from watchledger.reconcile.logs import Logs
from watchledger.scratch import materialize_with_cleanup, materialize
from watchledger.settings import DEFAULT_SETTINGS, Settings

# A play is nested three objects deep. Entries deeper than this limit need additional passes.
_LEVELS_PER_PASS = 4

_FIELDS_SCHEMA = "array<struct<field_path: string, json_type: string>>"


def profile_page_fields(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count every field path and JSON type in the landed pages' entries, by page kind.

    The load parses only known fields and turns everything else into nulls. Schema drift (a moved
    field, a number that became a string) appears here as a row with a later ``first_fetched_at``.

    An entry is an object in a successful response's top-level array. Its fields include those of
    nested objects at any depth. For duplicate keys, the last value is used.
    """
    pages = Logs.open(spark, location, settings)["history_pages"]
    variants.allow_duplicate_keys(spark)
    return materialize_with_cleanup(
        spark,
        lambda: _build_field_profile(_count_entries_by_schema(_extract_entries(pages))),
    )


def _extract_entries(pages: DataFrame) -> DataFrame:
    """Return one row per entry, with empty ``fields`` and its root object queued in ``open``."""
    body_exprs = ("body", variants.shorten_long_numbers("body"))
    elements_expr = f"coalesce({', '.join(map(variants.array_elements, body_exprs))})"
    responses = pages.filter("http_status = 200 and body != ''")
    return (
        repartition_small_input(
            responses.select("response_id", "kind", "fetched_at", "body")
        )
        .distinct()
        .selectExpr("kind", "fetched_at", f"explode({elements_expr}) as entry")
        .selectExpr(
            "kind",
            "fetched_at",
            f"explode(array({variants.members('entry')})) as members",
        )
        .filter("members is not null")
        .selectExpr(
            "kind",
            f"cast(array() as {_FIELDS_SCHEMA}) as fields",
            "array(struct('' as prefix, members)) as open",
            "1L as entries",
            "fetched_at as first_fetched_at",
            "fetched_at as last_fetched_at",
        )
    )


def _expand_nested_objects(entries: DataFrame) -> DataFrame:
    """Add the members of the ``open`` objects to ``fields`` and queue any nested objects next."""
    member = "struct(concat(parent.prefix, member.key) as path, member.value as value)"
    children = f"flatten(transform(open, parent -> transform(parent.members, member -> {member})))"
    parsed_field = (
        f"struct(field.path, field.value, {variants.members('field.value')} as members)"
    )
    json_type = f"nvl2(field.members, 'object', {variants.json_type('field.value')})"
    field_info = f"struct(field.path as field_path, {json_type} as json_type)"
    nested_objects = "filter(found, field -> field.members is not null)"
    parent = "struct(concat(field.path, '.') as prefix, field.members as members)"
    return (
        entries.withColumn(
            "found", expr(f"transform({children}, field -> {parsed_field})")
        )
        .withColumns(
            {
                "fields": expr(
                    f"array_union(fields, transform(found, field -> {field_info}))"
                ),
                "open": expr(f"transform({nested_objects}, field -> {parent})"),
            }
        )
        .drop("found")
    )


def _count_entries_by_schema(entries: DataFrame) -> DataFrame:
    """Count entries by their full ``fields`` list. Few schemas occur, so the shuffle is small."""
    schema_counts = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            entries = _expand_nested_objects(entries)
        is_finished = expr("size(open) = 0 as finished")
        counts = materialize(
            entries.groupBy("kind", "fields", is_finished).agg(
                *_build_summary_aggregates()
            )
        )
        schema_counts.append(counts.filter("finished"))
        if counts.filter("not finished").isEmpty():
            return reduce(DataFrame.union, schema_counts)
        # Filter in a generator to block predicate pushdown, which would re-evaluate each level.
        pending = entries.selectExpr(
            "inline(filter(array(struct(*)), row -> size(row.open) > 0))"
        )
        entries = materialize(pending)


def _build_summary_aggregates() -> list[Column]:
    return [
        F.sum("entries").alias("entries"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    ]


def _build_field_profile(schema_counts: DataFrame) -> DataFrame:
    by_field = schema_counts.selectExpr("*", "inline(fields)").groupBy(
        "kind", "field_path", "json_type"
    )
    kind_totals = schema_counts.groupBy("kind").agg(F.sum("entries").alias("of_kind"))
    return lookup(
        by_field.agg(*_build_summary_aggregates()), kind_totals, ["kind"]
    ).selectExpr(
        *("kind", "field_path", "json_type", "entries"),
        "entries / of_kind as entry_share",
        *("first_fetched_at", "last_fetched_at"),
    )
