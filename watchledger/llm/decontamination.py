"""Detect benchmark contamination in training documents with spaced seeds, in pure Spark SQL.

A spaced seed (Ma, Tromp and Li, 2002) hashes the tokens that a mask selects from a window, so it
tolerates substitutions at the positions that the mask ignores. Documents and benchmark items are
joined on their seeds, and each hit is verified by comparing the surrounding tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from watchledger.llm.corpus import DOC_KEY, Corpus
from watchledger.operators.skew import lookup
from watchledger.scratch import materialize_with_cleanup, materialize

# Tokens are lowercased runs of letters, marks and digits, represented by their hashes.
_TOKEN_HASHES_SQL = r"""transform(
    regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}]+', 0), token -> xxhash64(token)
)"""

# Texts are searched in overlapping blocks of this many tokens to keep the row size bounded.
_BLOCK_TOKENS = 1024


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``length`` aligned tokens with at most ``substitutions`` mismatches.

    An item with fewer than ``length`` tokens must match exactly and in full.

    Attributes:
        masks: Seed masks, with a 1 at each hashed position. A set of masks that could miss an
            overlap is rejected.
        min_tokens: Items with fewer tokens are ignored. Increase it if the benchmark has short
            answers, such as "yes", that would cause false positives.
    """

    length: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    min_tokens: int = 1

    def __post_init__(self) -> None:
        if not max(map(len, self.masks)) <= self.length <= 32:
            raise ValueError("length must lie between that of the longest mask and 32")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.length - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.length), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {mismatches}")

    @property
    def reach(self) -> int:
        """The maximum offset, in tokens, of a seed from the start of an overlap containing it."""
        return self.length - min(map(len, self.masks))

    @property
    def context(self) -> int:
        """The size, in tokens, of the window covering all overlaps that could contain a seed."""
        return self.reach + self.length


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = 500_000,
) -> DataFrame:
    """Report the overlaps of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``; ``contaminated``; ``n_overlaps``, the number of distinct overlap start
    positions; and ``item_ids``, in ascending order. All items that share a matched passage are
    listed, except for null ids. Matching ignores case, punctuation and whitespace. Null and empty
    texts on either side never match, and rows with a duplicate or null ``doc_id`` are each checked
    against their own text. Long texts are not truncated, extra columns are dropped regardless of
    name, and empty ``docs`` gives empty output.

    ``max_broadcast_seeds`` limits the broadcast size, at about 200 bytes per seed, and does not
    affect the result. If the seed index is within the limit, the documents are not shuffled.
    """
    corpus = Corpus.of(docs)
    contaminated = _find_contaminated_docs(
        corpus, benchmark, overlap, max_broadcast_seeds
    )
    return (
        corpus.rows.selectExpr(*DOC_KEY, "row.doc_id")
        .join(contaminated, DOC_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_overlaps is not null as contaminated",
            "coalesce(n_overlaps, 0) as n_overlaps",
            "coalesce(item_ids, array()) as item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = 500_000,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    corpus = Corpus.of(docs)
    contaminated = _find_contaminated_docs(
        corpus, benchmark, overlap, max_broadcast_seeds
    )
    return corpus.rows.join(contaminated, DOC_KEY, "left_anti").select("row.*")


def _find_contaminated_docs(
    corpus: Corpus, benchmark: DataFrame, overlap: OverlapRule, max_broadcast_seeds: int
) -> DataFrame:
    def find_matches() -> DataFrame:
        indexes, overlaps = [], []
        for items, rule in _group_items_by_rule(benchmark, overlap):
            indexes.append(materialize(_build_seed_index(items, rule)))
            seeds = _generate_seeds(corpus.texts, DOC_KEY, rule)
            hits = _join_seeds(
                seeds, indexes[-1].drop("item_ids"), rule, max_broadcast_seeds
            )
            overlaps.append(_verify_hits(hits, rule))
        matches = (
            reduce(DataFrame.union, overlaps)
            .groupBy(DOC_KEY)
            .agg(
                expr("bigint(size(collect_set(start))) as n_overlaps"),
                expr("collect_set(item_set) as item_sets"),
            )
            .selectExpr(*DOC_KEY, "n_overlaps", "explode(item_sets) as item_set")
        )
        item_lookup = (
            reduce(DataFrame.union, indexes).select("item_set", "item_ids").distinct()
        )
        return (
            lookup(matches, item_lookup, ["item_set"], "inner")
            .selectExpr(*DOC_KEY, "n_overlaps", "explode_outer(item_ids) as item_id")
            .groupBy(*DOC_KEY, "n_overlaps")
            .agg(expr("array_sort(collect_set(item_id)) as item_ids"))
        )

    return materialize_with_cleanup(benchmark.sparkSession, find_matches)


def _group_items_by_rule(
    benchmark: DataFrame, overlap: OverlapRule
) -> Iterator[tuple[DataFrame, OverlapRule]]:
    """Yield groups of benchmark items, each with the rule used to match them.

    Items shorter than every mask are matched exactly, in one extra pass per distinct length.
    """
    items = benchmark.selectExpr(
        "item_id", "text", f"size({_TOKEN_HASHES_SQL}) as n_tokens"
    )
    items = items.filter(col("n_tokens") >= max(overlap.min_tokens, 1))
    yield items, overlap
    short_lengths = items.filter(col("n_tokens") < min(map(len, overlap.masks))).select(
        "n_tokens"
    )
    for (length,) in short_lengths.distinct().collect():
        yield items.filter(col("n_tokens") == length), OverlapRule(
            length, 0, ("1" * length,)
        )


def _generate_seeds(
    texts: DataFrame, keys: list[str], overlap: OverlapRule
) -> DataFrame:
    """Return one row per mask and token position, with the ``seed`` starting at ``block + at``.

    ``tokens`` holds the block and its surrounding tokens; the seed's context window starts at index
    ``at``. Positions outside the text are zero-padded.
    """
    min_mask_length = min(map(len, overlap.masks))
    left_pad, right_pad = (
        f"array_repeat(0L, {size})" for size in (overlap.reach, overlap.length)
    )
    padded = f"concat({left_pad}, tokens, {right_pad})"
    seed_exprs = (
        f"xxhash64({mask_index}, "
        + ", ".join(
            f"tokens[at + {overlap.reach + offset}]" for offset in _mask_offsets(mask)
        )
        + ")"
        for mask_index, mask in enumerate(overlap.masks)
    )
    last_start = f"n_tokens - {min_mask_length}"
    return (
        # Use explode so that the optimizer does not inline the tokenisation into later filters.
        texts.selectExpr(*keys, f"explode(array({_TOKEN_HASHES_SQL})) as tokens")
        .selectExpr(*keys, "size(tokens) as n_tokens", f"{padded} as tokens")
        .filter(f"{last_start} >= 0")
        .selectExpr(
            "*", f"explode(sequence(0, {last_start}, {_BLOCK_TOKENS})) as block"
        )
        .withColumn(
            "tokens",
            expr(f"slice(tokens, block + 1, {_BLOCK_TOKENS + overlap.context})"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least({_BLOCK_TOKENS - 1}, {last_start} - block))) as at",
        )
        .selectExpr("*", f"explode(array({', '.join(seed_exprs)})) as seed")
    )


def _build_seed_index(benchmark: DataFrame, overlap: OverlapRule) -> DataFrame:
    """Build an inverted index from each distinct benchmark seed and context to its ``item_ids``.

    ``item_set``, a hash of those ids, is a surrogate key that keeps rows small during the search.
    """
    return (
        _generate_seeds(benchmark.select("item_id", "text"), ["item_id"], overlap)
        .groupBy(
            "seed",
            expr(f"slice(tokens, at + 1, {overlap.context}) as expected"),
            expr(f"least(n_tokens, {overlap.length}) as width"),
        )
        .agg(expr("array_sort(collect_set(item_id)) as item_ids"))
        .withColumn("item_set", xxhash64("item_ids"))
    )


def _join_seeds(
    seeds: DataFrame, index: DataFrame, overlap: OverlapRule, broadcast_limit: int
) -> DataFrame:
    """Join document seeds to the benchmark index, broadcasting the index if it is small enough.

    A larger index uses a shuffle join, after a broadcast single-hash Bloom filter has dropped most
    document rows on the map side. The filter has at most one row per bucket (``cell``).
    """
    context_expr = f"slice(tokens, at + 1, {overlap.context}) as actual"
    columns = [*DOC_KEY, "seed", "block + at as position", context_expr]
    if index.count() <= broadcast_limit:
        return seeds.join(broadcast(index), "seed").selectExpr(
            *columns, "expected", "width", "item_set"
        )
    bucket_expr = f"pmod(shiftright(seed, 6), {8 * max(broadcast_limit, 1)}) as cell"
    bit_expr = "int(seed & 63)"
    bloom_filter = index.groupBy(expr(bucket_expr)).agg(
        expr(f"bit_or(shiftleft(1L, {bit_expr})) as bits")
    )
    return (
        seeds.selectExpr("*", bucket_expr)
        .join(broadcast(bloom_filter), "cell")
        .filter(f"bit_get(bits, {bit_expr}) = 1")
        .selectExpr(*columns)
        .join(index, "seed")
    )


def _verify_hits(hits: DataFrame, overlap: OverlapRule) -> DataFrame:
    """Return one row per seed hit and verified overlap, with the overlap's ``start`` position."""

    def build_bitmask(condition: str) -> str:
        positions = range(overlap.context)
        return " | ".join(
            f"if({condition.format(i)}, {1 << i}L, 0L)" for i in positions
        )

    window_mask = "shiftleft(shiftleft(1L, width) - 1, shift)"
    max_mismatches = f"if(width = {overlap.length}, {overlap.substitutions}, 0)"
    return (
        hits.selectExpr(
            *DOC_KEY,
            "item_set",
            "position",
            "width",
            f"{build_bitmask('actual[{0}] != expected[{0}]')} as differing",
            f"{build_bitmask('actual[{0}] = 0 or expected[{0}] = 0')} as outside",
        )
        .selectExpr("*", f"explode(sequence(0, {overlap.reach})) as shift")
        .filter(
            f"(outside & {window_mask}) = 0 and bit_count(differing & {window_mask}) <= {max_mismatches}"
        )
        .selectExpr(
            *DOC_KEY, "item_set", f"position - {overlap.reach} + shift as start"
        )
    )
