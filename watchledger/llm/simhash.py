"""Near-duplicate detection with SimHash, using deletion variants to generate candidates.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit (Zhang, Qin, Wang, Sun and Lu, SSDBM 2013). Replacing that bit with a
wildcard makes the segments equal, so an equi-join on all single-wildcard variants finds every pair.

Duplicates are never expanded into pairs. Identical fingerprints are deduplicated first,
fingerprints that share a segment value are grouped into one join row (a *cell*), and each task
emits only a spanning forest of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct
from xxhash import xxh64_intdigest

from watchledger.llm.batches import distinct, apply_text_udf, slice_by_size
from watchledger.llm.corpus import DOC_KEY, Corpus, restore_doc_id
from watchledger.llm.shingles import mix64
from watchledger.operators.components import connected_components
from watchledger.operators.skew import lookup
from watchledger.scratch import materialize_with_cleanup, materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_FINGERPRINT_BATCH_SIZE = 1 << 19

# Cell pairs with at most this many fingerprint pairs are prefiltered by distance in the join.
_MAX_PAIRS_IN_JOIN = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for computing and matching SimHash fingerprints.

    Attributes:
        cell_size: Approximate maximum number of fingerprints per row. Does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    cell_size: int = 16_384

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.cell_size < 1
            or not 0 <= self.max_distance < 32
        ):
            raise ValueError(
                "sizes must be positive and max_distance must lie between 0 and 31"
            )

    @property
    def segments(self) -> list[int]:
        """Bit mask of each segment. Segments are interleaved: bit i belongs to segment i mod n."""
        n_segments = max(self.max_distance // 2 + 1, 2)
        return [
            sum(1 << bit for bit in range(segment, 64, n_segments))
            for segment in range(n_segments)
        ]


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the XXH64 hashes (seed 42) of the space-joined shingles, including
    duplicates. A text shorter than ``shingle_words`` forms a single shingle. Null or blank text has
    fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _compute_fingerprint(text.lower().split(), shingle_words)
            for text in encoded
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_text_udf(fingerprint_batch, "long", text)


def group_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``is_duplicate`` for each row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    ``is_duplicate`` is false for one document per component, the one with the smallest id. Null and
    empty texts have fingerprint 0 and are matched like any other text. Rows with a duplicate or null
    id are each matched on their own text; rows with the same id and text get the same result. Empty
    input produces empty output.
    """
    corpus = Corpus.of(docs)
    groups_df = materialize_with_cleanup(
        docs.sparkSession, partial(_group_by_fingerprint, corpus, simhash)
    )
    return (
        corpus.rows.selectExpr(*DOC_KEY, "row.doc_id")
        .join(groups_df, DOC_KEY)
        .select(
            "doc_id",
            expr("lower(lpad(hex(fingerprint), 16, '0')) as fingerprint"),
            restore_doc_id("first").alias("component_id"),
            "is_duplicate",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per component found by :func:`group_near_duplicates`."""
    corpus = Corpus.of(docs)
    duplicates_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _group_by_fingerprint(corpus, simhash)
        .filter("is_duplicate")
        .select(DOC_KEY),
    )
    return corpus.documents.join(duplicates_df, DOC_KEY, "left_anti").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the full near-duplicate graph.

    The input's ``fingerprint`` values must be distinct. The input is scanned twice.
    """
    masks = ", ".join(
        f"{np.uint64(mask).astype(np.int64)}L" for mask in simhash.segments
    )
    segments_df = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({masks})) as (segment, mask)"
    ).selectExpr("fingerprint", "segment", "fingerprint & mask as value")
    hot_keys_df = materialize(
        segments_df.groupBy("segment", "value")
        .agg(expr(f"int(ceil(count(*) / {simhash.cell_size})) as parts"))
        .filter("parts > 1")
    )
    salt = expr("int(pmod(xxhash64(fingerprint), coalesce(parts, 1))) as part")
    cells_df = materialize(
        segments_df.join(hot_keys_df, ["segment", "value"], "left")
        .groupBy("segment", "value", salt)
        .agg(collect_list("fingerprint").alias("members"))
    )
    candidates_df = _join_candidate_cells(cells_df, hot_keys_df, simhash)
    return candidates_df.mapInArrow(
        partial(_build_spanning_edges, simhash=simhash), "a long, b long"
    )


def _group_by_fingerprint(corpus: Corpus, simhash: SimHashConfig) -> DataFrame:
    fingerprint_col = fingerprint("text", simhash.shingle_words).alias("fingerprint")
    hashed_df = materialize(corpus.texts.select(*DOC_KEY, fingerprint_col))
    canonical_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(struct(*DOC_KEY)).alias("first"))
    )
    components_df = connected_components(
        link_fingerprints(canonical_df.select("fingerprint"), simhash)
    )
    linked_df = materialize(
        canonical_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    component_min_df = linked_df.groupBy("component").agg(F.min("first").alias("first"))
    canonical_df = canonical_df.join(linked_df, "fingerprint", "left_anti").unionByName(
        lookup(linked_df.drop("first"), component_min_df, ["component"]).drop(
            "component"
        )
    )
    return lookup(hashed_df, canonical_df, ["fingerprint"]).selectExpr(
        *DOC_KEY,
        "fingerprint",
        "first.doc as first",
        "struct(doc, twin) != first as is_duplicate",
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _join_candidate_cells(
    cells_df: DataFrame, hot_keys_df: DataFrame, simhash: SimHashConfig
) -> DataFrame:
    """Return cell pairs whose segments differ in at most one bit and that may contain a match.

    Cells with a 0 at the wildcard bit join cells with a 1, and equal segments join on wildcard -1,
    so each cell pair is generated once. When a hot key is salted into several cells, their pairs
    form a grid in which each position has its own join key.
    """
    n_segments = len(simhash.segments)

    def explode_variants(df: DataFrame) -> DataFrame:
        wildcard_expr = f"explode(array_append(sequence(segment, 63, {n_segments}), -1)) as wildcard"
        bit_expr = "if(wildcard < 0, 0L, shiftleft(1L, wildcard))"
        return df.selectExpr("*", wildcard_expr).selectExpr(
            "*", f"value & ~{bit_expr} as variant"
        )

    join_keys = ["segment", "wildcard", "variant"]
    grid_sizes_df = materialize(
        explode_variants(hot_keys_df)
        .groupBy(join_keys)
        .agg(F.max("parts").alias("parts"))
    )
    replicated_df = (
        explode_variants(cells_df)
        .join(grid_sizes_df, join_keys, "left")
        .filter("wildcard >= 0 or size(members) > 1 or parts > 1")
        .selectExpr("*", "explode(sequence(0, coalesce(parts, 1) - 1)) as other")
    )
    left_df = replicated_df.filter("variant = value").selectExpr(
        *join_keys, "part as row", "other as column", "members as left"
    )
    right_df = replicated_df.filter(
        "variant != value or wildcard < 0 and other <= part"
    ).selectExpr(*join_keys, "other as row", "part as column", "members as right")
    match_condition = f"bit_count(x ^ y) between 1 and {simhash.max_distance}"
    return (
        left_df.join(right_df, [*join_keys, "row", "column"])
        .filter(
            f"bigint(size(left)) * size(right) > {_MAX_PAIRS_IN_JOIN}"
            f" or exists(left, x -> exists(right, y -> {match_condition}))"
        )
        .select("segment", "left", "right")
    )


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], simhash: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate cell pairs and link each fingerprint to the smallest in its local component."""
    for batch in batches:
        sizes = sum(
            pc.list_value_length(batch[side]).to_numpy() for side in ("left", "right")
        )
        for row_slice in slice_by_size(sizes, _FINGERPRINT_BATCH_SIZE):
            cell_pairs = batch[row_slice]
            left, right = (
                cell_pairs[side].flatten().to_numpy() for side in ("left", "right")
            )
            nodes = distinct(np.concatenate([left, right]))
            left = np.searchsorted(nodes, left)
            right = np.searchsorted(nodes, right)
            parent = np.arange(len(nodes))
            for left_matches, right_matches in _find_close_pairs(cell_pairs, simhash):
                _union_components(parent, left[left_matches], right[right_matches])
            non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
            yield pa.record_batch(
                {"a": nodes[non_roots], "b": nodes[_find_roots(parent, non_roots)]}
            )


def _find_close_pairs(
    cell_pairs: pa.RecordBatch, simhash: SimHashConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of left and right indices of the matching fingerprints in each cell pair.

    The bits outside the segment are split into k + 1 blocks. A pair within Hamming distance k is
    equal in at least one block, so only fingerprints that share a block value are compared.
    """
    sides = [cell_pairs["left"], cell_pairs["right"]]
    left, right = (side.flatten().to_numpy().view(np.uint64) for side in sides)
    left_rows, right_rows = (
        np.repeat(np.arange(len(side)), pc.list_value_length(side).to_numpy())
        for side in sides
    )
    salt = mix64(np.arange(len(cell_pairs), dtype=np.uint64))
    n_blocks = simhash.max_distance + 1
    non_segment_bits = [
        [1 << bit for bit in range(64) if not mask >> bit & 1]
        for mask in simhash.segments
    ]
    for block in range(n_blocks):
        masks = np.array(
            [sum(bits[block::n_blocks]) for bits in non_segment_bits], np.uint64
        )
        masks = masks[cell_pairs["segment"].to_numpy()]
        left_keys = (left & masks[left_rows]) ^ salt[left_rows]
        right_keys = (right & masks[right_rows]) ^ salt[right_rows]
        order = np.argsort(right_keys)
        cursor, end = (
            np.searchsorted(right_keys[order], left_keys, side)
            for side in ("left", "right")
        )
        pending = np.flatnonzero(cursor < end)
        while len(pending):
            candidates = order[cursor[pending]]
            is_match = (
                np.bitwise_count(left[pending] ^ right[candidates])
                <= simhash.max_distance
            )
            yield pending[is_match], candidates[is_match]
            cursor[pending] += 1
            pending = pending[cursor[pending] < end[pending]]


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the roots of ``nodes`` in a union-find forest, applying path halving in place."""
    while not np.array_equal(grandparents := parent[parent[nodes]], nodes):
        parent[nodes] = grandparents
        nodes = grandparents
    return nodes


def _union_components(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parent, a)
        b = _find_roots(parent, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(parent, a, b)
