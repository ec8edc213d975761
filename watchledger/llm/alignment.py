"""Align the tokens of two tokenizers, A and B, by their byte offsets in the text.

Token boundaries shared by both tokenizers split the two sequences into *groups*. Two tokens are
*linked* if their byte spans overlap. The document frequency of each linked id pair gives a mapping
between the vocabularies, which is needed to transfer embeddings or predictions between models.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from watchledger.llm.batches import (
    apply_text_udf,
    run_start_mask,
    slice_by_size,
    make_struct_array,
    expand_struct,
)
from watchledger.llm.pair_index import (
    ID_BITS,
    PAIR_COLUMNS,
    PairIndex,
    pack_pairs,
    unpack_pairs,
)
from watchledger.llm.vocabularies import Vocabulary, concat_runs, with_leading_space
from watchledger.scratch import materialize_with_cleanup, materialize

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a_id: int, b_id: int, n: int>>"
)
_SCORE_COLUMNS = ("n_best", "count_sum")

# Encoding benefits from large slices, where more words repeat; alignment needs far more memory.
_ENCODE_SLICE_BYTES = 6 << 20
_ALIGN_SLICE_BYTES = 1 << 18

# Separator after an id: within a side, after side A, after a group, after a text's last group.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of two tokenizers, each with fewer than 2 ** 20 ids."""

    a: Vocabulary
    b: Vocabulary

    def __post_init__(self) -> None:
        if self._n_ids > 1 << ID_BITS:
            raise ValueError(f"a vocabulary has more than {1 << ID_BITS} ids")

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Compute the :func:`align_tokens` columns for a batch of texts."""
        a_ids = self.a.encode(texts)
        b_ids = self.b.encode(texts)
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), _ALIGN_SLICE_BYTES)
        return pa.concat_arrays(
            [self._align(texts[s], a_ids[s], b_ids[s]) for s in slices]
        )

    def _align(
        self, texts: pa.Array, a_lists: pa.ListArray, b_lists: pa.ListArray
    ) -> pa.Array:
        expected_bytes = with_leading_space(texts).cast(pa.binary())
        is_valid = pc.not_equal(texts, "")
        for vocabulary, lists in ((self.a, a_lists), (self.b, b_lists)):
            is_valid = pc.and_(
                is_valid, pc.equal(vocabulary.spell(lists), expected_bytes)
            )
        a, b = (
            lists.filter(is_valid).flatten().to_numpy() for lists in (a_lists, b_lists)
        )
        n_a, n_b = (
            pc.if_else(is_valid, lists.value_lengths(), 0).to_numpy()
            for lists in (a_lists, b_lists)
        )

        # Both sides now cover the same bytes. Each span between adjacent token boundaries, from
        # either side, is one link.
        a_ends = self.a.token_ends(a)
        b_ends = self.b.token_ends(b)
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = 1
        end_flags[b_ends] |= 2
        end_flags = end_flags[end_flags > 0]
        link_a, link_b = (
            np.cumsum(is_end, dtype=np.int32) - is_end
            for is_end in (end_flags & 1, end_flags >> 1)
        )
        shared_ends = np.flatnonzero(end_flags == 3)

        text_offsets = np.append(0, np.cumsum(n_a))
        link_offsets = np.searchsorted(link_a, text_offsets)
        group_offsets = np.searchsorted(shared_ends, link_offsets)
        return make_struct_array(
            n_a=n_a,
            n_b=n_b,
            n_groups=np.diff(group_offsets),
            n_links=np.diff(link_offsets),
            groups=self._written(
                a, b, link_a[shared_ends] + 1, link_b[shared_ends] + 1, group_offsets
            ),
            links=_build_pair_counts(a[link_a], b[link_b], np.diff(link_offsets)),
        )

    def _written(
        self,
        a: np.ndarray,
        b: np.ndarray,
        a_stops: np.ndarray,
        b_stops: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups to a string.

        ``a_stops`` and ``b_stops`` are the cumulative token counts at the end of each group.
        """
        group_ends = np.append(0, a_stops + b_stops)
        a_side_ends = a_stops + np.append(0, b_stops)[:-1]
        deltas = np.zeros(group_ends[-1] + 1, np.int8)
        deltas[a_side_ends], deltas[group_ends[1:]] = 1, -1
        is_b = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)

        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[~is_b], lookup_indices[is_b] = a, b
        lookup_indices *= len(_SEPARATORS)
        lookup_indices[a_side_ends - 1] += _SEPARATORS.index("|")
        lookup_indices[group_ends[1:] - 1] += _SEPARATORS.index(";")
        lookup_indices[group_ends[offsets[1:][np.diff(offsets) > 0]] - 1] += 1
        return concat_runs(self._written_ids.take(lookup_indices), group_ends[offsets])

    @property
    def _n_ids(self) -> int:
        return max(len(self.a.token_bytes), len(self.b.token_bytes))

    @cached_property
    def _written_ids(self) -> pa.Array:
        return pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(self._n_ids)
                for sep in _SEPARATORS
            ]
        )


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Add token alignment columns for each row's ``text``, without truncation or a shuffle.

    The text is prefixed with a space. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count the
    tokens, groups and links. ``groups`` lists all ids in order, e.g. ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds the distinct linked id pairs, sorted, as ``a_id``, ``b_id`` and link count ``n``.

    A text has no tokens if it is null or empty, or if either tokenizer does not round-trip its
    bytes exactly. Duplicate rows are preserved, empty input gives empty output, and existing
    columns with the same names are replaced.
    """
    return expand_struct(
        docs,
        apply_text_udf(aligner.align, _ALIGNMENT_SCHEMA, "text", _ENCODE_SLICE_BYTES),
    )


def count_linked_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return :meth:`PairIndex.counts` for the ``links`` column, treating each row as a document."""
    return materialize_with_cleanup(
        aligned_df.sparkSession,
        lambda: PairIndex.of(_add_unique_id(aligned_df.select("links"))).counts(),
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with two scores of how frequent they are across the dataset.

    A pair's count is the number of rows that link it, including duplicate rows. ``count_sum`` is
    the sum of the counts of a row's links. ``n_best`` is the number of its links that have the
    highest count for their A id, ties included. Both are 0 for a row without links. Existing
    columns with these two names are replaced, all others are preserved, and empty input gives
    empty output.
    """
    passthrough_cols = [
        name
        for name in aligned_df.columns
        if name.lower() not in ("links", *_SCORE_COLUMNS)
    ]

    def compute_scores() -> DataFrame:
        row = struct("*").withField("links", lit(False)).alias("row")
        docs = _add_unique_id(aligned_df.select(row, "links"))
        index = PairIndex.of(docs)
        weights = index.counts().selectExpr(*PAIR_COLUMNS, "bigint(is_best)", "n_docs")
        scores = index.sum_over_links(weights.toDF(*PAIR_COLUMNS, *_SCORE_COLUMNS))
        return docs.join(scores.hint("shuffle_hash"), "number", "left").select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            *(coalesce(name, lit(0)).alias(name) for name in _SCORE_COLUMNS),
        )

    return materialize_with_cleanup(aligned_df.sparkSession, compute_scores)


def _add_unique_id(df: DataFrame) -> DataFrame:
    """Add a unique ``number`` column and materialize it so ids are stable across task retries."""
    return materialize(df.withColumn("number", monotonically_increasing_id()))


def _build_pair_counts(
    a_id: np.ndarray, b_id: np.ndarray, n_links: np.ndarray
) -> pa.ListArray:
    packed = np.sort(
        pack_pairs(np.repeat(np.arange(len(n_links)), n_links), a_id, b_id)
    )
    run_starts = np.flatnonzero(run_start_mask(packed))
    text_indices, a_id, b_id = unpack_pairs(packed[run_starts])
    pairs = make_struct_array(
        a_id=a_id, b_id=b_id, n=np.diff(run_starts, append=len(packed)).astype(np.int32)
    )
    offsets = np.searchsorted(text_indices, np.arange(len(n_links) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pairs)
