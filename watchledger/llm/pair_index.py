"""An inverted index from token id pairs to the documents in which they are linked.

Documents are numbered and grouped into blocks. Each entry covers one pair in one block, which
limits skew: even a pair that occurs in every document is split into one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, pmod

from watchledger.llm.batches import slice_by_size
from watchledger.llm.bitmaps import BLOCK_BITS, Bitmaps
from watchledger.operators.skew import lookup
from watchledger.scratch import materialize_with_cleanup

PAIR_COLUMNS = ["a_id", "b_id"]

# Bits per token id. Within a task, a pair and a small index are packed into one integer.
ID_BITS = 20

_ENTRY_KEY_SCHEMA = "block long, a_id int, b_id int"
_BITMAP_BYTES_PER_BATCH = 1 << 19
_BLOCKS_PER_BATCH = 256
# Maximum number of tasks that read a block's postings. Each emits a partial sum per document.
_READERS_PER_BLOCK = 8


@dataclass(frozen=True)
class PairIndex:
    """An inverted index of token pairs with per-document occurrence counts.

    Attributes:
        entries: One row per ``block``, ``a_id`` and ``b_id``, with the ``documents`` bitmap, the
            bit ``planes`` of the occurrence counts, and the popcounts ``n_docs`` and ``n_links``.
    """

    entries: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> PairIndex:
        """Build the index from rows with a unique ``number`` and ``links`` of (a_id, b_id, n).

        The bitmaps are smallest when the rows of each partition are numbered consecutively.
        """
        postings_df = docs.select("number", "links").mapInArrow(
            _build_postings, f"{_ENTRY_KEY_SCHEMA}, planes binary"
        )
        grouped_df = postings_df.groupBy("block", *PAIR_COLUMNS).agg(
            collect_list("planes").alias("parts")
        )
        schema = f"{_ENTRY_KEY_SCHEMA}, documents binary, planes binary, n_docs long, n_links long"
        return cls(
            materialize_with_cleanup(
                docs.sparkSession, lambda: grouped_df.mapInArrow(_merge, schema)
            )
        )

    def counts(self) -> DataFrame:
        """Return the corpus-wide ``n_docs`` and ``n_links`` of each pair.

        ``is_best`` flags the pairs with the highest document frequency for their ``a_id``,
        including ties. Each id has at most one pair per id in the other vocabulary.
        """
        return (
            self.entries.groupBy(PAIR_COLUMNS)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
            .withColumn(
                "is_best", expr("n_docs = max(n_docs) over (partition by a_id)")
            )
        )

    def sum_over_links(self, weights: DataFrame) -> DataFrame:
        """Sum integer pair weights over each document's links, one row per ``number`` with links.

        ``weights`` has one row per pair, and each of its non-key columns is summed.
        """
        names = [name for name in weights.columns if name not in PAIR_COLUMNS]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = batch["block"].to_numpy()
                sizes = pc.binary_length(batch["planes"]).to_numpy().astype(np.int64)
                sizes[1:] += (block[1:] != block[:-1]) * (
                    _BITMAP_BYTES_PER_BATCH // _BLOCKS_PER_BATCH
                )
                for row_slice in slice_by_size(sizes, _BITMAP_BYTES_PER_BATCH):
                    yield _sum_postings(batch[row_slice], names)

        return (
            lookup(
                self.entries.select("block", *PAIR_COLUMNS, "planes"),
                weights,
                PAIR_COLUMNS,
                "inner",
            )
            .repartition("block", pmod(F.hash(*PAIR_COLUMNS), lit(_READERS_PER_BLOCK)))
            .sortWithinPartitions("block")
            .mapInArrow(
                compute_partial_sums,
                ", ".join(f"{name} long" for name in ["number", *names]),
            )
            .groupBy("number")
            .agg(*(F.sum(name).alias(name) for name in names))
        )


def pack_pairs(group_id: np.ndarray, a_id: np.ndarray, b_id: np.ndarray) -> np.ndarray:
    return (group_id.astype(np.int64) << ID_BITS | a_id) << ID_BITS | b_id


def unpack_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a_id, b_id = (
        (packed >> shift & (1 << ID_BITS) - 1).astype(np.int32)
        for shift in (ID_BITS, 0)
    )
    return packed >> 2 * ID_BITS, a_id, b_id


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build partial bit planes for each block and pair within each batch."""
    for batch in batches:
        row_idx = pc.list_parent_indices(batch["links"]).to_numpy()
        a_id, b_id, counts = (
            np.asarray(field) for field in batch["links"].flatten().flatten()
        )
        block, doc_offset = np.divmod(batch["number"].to_numpy(), 1 << BLOCK_BITS)
        blocks, block_code = np.unique(block, return_inverse=True)
        keys = pa.array(pack_pairs(block_code[row_idx], a_id, b_id)).dictionary_encode()
        planes = Bitmaps.of(
            keys.indices.to_numpy(), doc_offset[row_idx], counts, len(keys.dictionary)
        )
        block_code, a_id, b_id = unpack_pairs(keys.dictionary.to_numpy())
        yield pa.record_batch(
            {
                "block": blocks[block_code],
                "a_id": a_id,
                "b_id": b_id,
                "planes": planes.to_arrow(),
            }
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each entry's partial bit planes. They cover disjoint documents, so OR adds them."""
    for batch in batches:
        entry_idx = pc.list_parent_indices(batch["parts"]).to_numpy()
        planes = Bitmaps.from_arrow(
            batch["parts"].flatten(), entry_idx, len(batch)
        ).merged()
        documents = planes.members()
        yield pa.record_batch(
            {name: batch[name] for name in ("block", *PAIR_COLUMNS)}
            | {"documents": documents.to_arrow(), "planes": planes.to_arrow()}
            | {"n_docs": documents.totals(), "n_links": planes.totals()}
        )


def _sum_postings(entries: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    planes = Bitmaps.from_arrow(
        entries["planes"], np.arange(len(entries)), len(entries)
    )
    entry_idx, doc_offset, counts = planes.postings()
    blocks, block_code = np.unique(entries["block"].to_numpy(), return_inverse=True)
    slots = block_code[entry_idx] << BLOCK_BITS | doc_offset
    used_slots = np.flatnonzero(np.bincount(slots))
    columns = {
        "number": blocks[used_slots >> BLOCK_BITS] << BLOCK_BITS
        | used_slots % (1 << BLOCK_BITS)
    }
    for name in names:
        totals = np.zeros(len(blocks) << BLOCK_BITS, np.int64)
        np.add.at(totals, slots, entries[name].to_numpy()[entry_idx] * counts)
        columns[name] = totals[used_slots]
    return pa.record_batch(columns)
