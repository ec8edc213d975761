"""Audit overlap between corpus filters: removals per filter order, and failures unique to each.

For a given order, the filter that removes a document depends only on the set of filters it fails.
Documents are therefore counted by that set, and all orders are computed from this small aggregate.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    regexp_count,
    sha2,
    unhex,
)

from watchledger.llm.batches import sanitize_text
from watchledger.llm.term_matrix import TermMatrix
from watchledger.operators.skew import salted_join
from watchledger.scratch import materialize_with_cleanup, materialize

_MAX_FILTERS = 6


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for filters A to D. Filter E flags exact duplicates and has no threshold.

    Attributes:
        min_words: Filter A, the minimum word count.
        min_distinct_percent: Filter B, the minimum percentage of distinct words.
        max_capital_percent: Filter C, the maximum percentage of code points that are A to Z.
        symbols: Filter D, the disallowed characters.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    symbols: str = "#$%&*|"


def flag_documents(
    docs: DataFrame, thresholds: FilterThresholds = FilterThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and filter failure flags ``A`` to ``E``.

    ``n_words`` and ``n_distinct`` come from the document-term matrix of the untruncated texts.
    Null text is treated as empty. A row fails E if a row with a smaller id has the same text, so
    rows tied for the smallest id all pass; null ids sort last. Extra columns are dropped.
    """
    text = sanitize_text("text")
    n_capitals = regexp_count(text, lit("[A-Z]")).cast("long")
    symbol_pattern = (
        f"[{re.escape(thresholds.symbols)}]" if thresholds.symbols else "(?!)"
    )
    features = docs.select(
        "doc_id",
        "source",
        "text",
        (
            100 * n_capitals
            > thresholds.max_capital_percent * length(text).cast("long")
        ).alias("C"),
        text.rlike(symbol_pattern).alias("D"),
        unhex(sha2(coalesce("text", lit("")), 256)).alias("digest"),
    )
    doc_stats = materialize_with_cleanup(
        docs.sparkSession,
        lambda: TermMatrix.of(features)
        .row_totals()
        .select("row.*", "n_words", "n_distinct"),
    )
    digest_counts = doc_stats.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    canonical_ids = materialize(digest_counts.filter("n > 1").drop("n"))
    return salted_join(
        doc_stats, canonical_ids, "digest", salt_from="doc_id"
    ).selectExpr(
        "doc_id",
        "source",
        "n_words",
        "n_distinct",
        f"n_words < {thresholds.min_words} as A",
        f"100 * n_distinct < {thresholds.min_distinct_percent} * n_words as B",
        "C",
        "D",
        "first is not null and not doc_id <=> first as E",
    )


def audit_filters(
    flagged: DataFrame,
    labels: DataFrame,
    filters: Sequence[str] = "ABCDE",
    part: str = "source",
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and ``step``.

    ``flagged`` has ``doc_id`` and one boolean column per filter, named with a single letter. A null
    flag counts as a pass, and a null ``part`` becomes the empty string. ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; conflicting labels resolve to 1. Duplicate rows are each counted,
    extra columns are ignored, and empty input gives empty output. Zero counts are included.

    Columns:
        kept: Documents remaining after this step.
        removed: Documents removed by this step's ``filter``.
        redundant: Documents that fail this filter but were removed by an earlier step.
        unique_fails: Documents that fail only this filter.
        good_lost, toxic_lost: Documents removed at this step with a quality or toxic label of 1.
        shapley: The filter's removals summed over all orders, which equals its Shapley value times
            the number of orders.
    """
    valid_names = {name.upper() for name in filters if re.fullmatch("[A-Za-z]", name)}
    if not 0 < len(filters) <= _MAX_FILTERS or len(valid_names) != len(filters):
        raise ValueError(
            f"give 1 to {_MAX_FILTERS} filters, each named by a letter of its own"
        )
    filter_bits = {name: 1 << index for index, name in enumerate(filters)}
    step_structs = ", ".join(
        f"struct('{''.join(order)}', {index + 1}, '{name}', {filter_bits[name]}, "
        f"{sum(map(filter_bits.get, order[:index]))})"
        for order in permutations(filters)
        for index, name in enumerate(order)
    )

    fails_current = "failed & own != 0"
    fails_earlier = "failed & earlier != 0"
    removed = f"{fails_current} and not {fails_earlier}"
    metrics = {
        "kept": ("documents", f"not {fails_current} and not {fails_earlier}"),
        "removed": ("documents", removed),
        "redundant": ("documents", f"{fails_current} and {fails_earlier}"),
        "unique_fails": ("documents", "failed = own"),
        "good_lost": ("good", removed),
        "toxic_lost": ("toxic", removed),
        # Each of the filters that a document fails comes first in the same number of orders.
        "shapley": (
            f"documents * ({factorial(len(filters))} div bit_count(failed))",
            fails_current,
        ),
    }
    return (
        _count_by_failure_mask(flagged, labels, filter_bits, part)
        .selectExpr(
            "*",
            f"inline(array({step_structs})) as (filter_order, step, filter, own, earlier)",
        )
        .groupBy("part", "filter_order", "step", "filter")
        .agg(
            *(
                expr(f"sum(if({condition}, {value}, 0)) as {name}")
                for name, (value, condition) in metrics.items()
            )
        )
        .select("part", "filter_order", "step", *metrics, "filter")
    )


def _count_by_failure_mask(
    flagged: DataFrame, labels: DataFrame, filter_bits: dict[str, int], part: str
) -> DataFrame:
    """Count documents by ``part`` and ``failed``, the bitmask of the filters they fail."""
    failure_mask = " + ".join(
        f"if({name}, {bit}, 0)" for name, bit in filter_bits.items()
    )
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) as is_good"), expr("bool_or(toxic = 1) as is_toxic")
    )
    doc_masks = flagged.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        expr(failure_mask).alias("failed"),
    )
    return (
        salted_join(doc_masks, doc_labels, "doc_id", salt_from="*")
        .groupBy("part", "failed")
        .agg(
            expr("count(*) as documents"),
            expr("count_if(is_good) as good"),
            expr("count_if(is_toxic) as toxic"),
        )
    )
