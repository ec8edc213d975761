"""A sparse document-term matrix, stored as compressed sparse row shards over a global dictionary.

Each batch of texts becomes a shard with a local vocabulary. To assign global term ids, only those
vocabularies are shuffled, bucketed by word hash. Even the most frequent word is therefore shuffled
once per shard, and the dictionary is never collected or broadcast. Each shard then remaps its
local codes to the global ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, monotonically_increasing_id, struct
from xxhash import xxh3_64_intdigest

from watchledger.llm.batches import (
    EncodedWords,
    map_text_batches,
    run_start_mask,
    make_struct_array,
    sanitize_text,
)
from watchledger.operators.skew import estimated_bytes, get_shuffle_partitions
from watchledger.scratch import materialize_with_cleanup, materialize

_SHARD_BYTES = 8 << 20

# A task holds one bucket's distinct words in memory, so the bucket count scales with input size.
_BYTES_PER_BUCKET = 4 << 20
_MAX_BUCKETS = 1 << 26

_TERM_IDS_SCHEMA = (
    "bucket int, shard long, ids array<long>, new_terms array<string>, first_new long"
)


@dataclass(frozen=True)
class TermMatrix:
    """Term frequencies for each document.

    A word is a case-sensitive run of characters other than ASCII whitespace.

    Attributes:
        dictionary: Each ``term`` in the corpus and its ``term_id``. The ids are valid for this
            matrix only, and need not be consecutive.
        shards: One row per shard. ``rows`` has one struct per document, with all its columns
            except the text. For document i, positions ``indptr[i]`` up to ``indptr[i + 1]`` hold
            its ascending term ids in ``indices`` and their frequencies in ``counts``.
    """

    dictionary: DataFrame
    shards: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = _SHARD_BYTES) -> TermMatrix:
        """Build the matrix from each row's full ``text``. At least one other column is required.

        Null and empty texts yield empty matrix rows, duplicate rows are kept, and empty input has
        no shards. A shard holds up to about ``shard_bytes`` of text, or a single longer text.
        """
        other_cols = [name for name in docs.columns if name.lower() != "text"]
        row = struct(*(docs[f"`{name.replace('`', '``')}`"] for name in other_cols))
        packed_docs = docs.select(row.alias("row"), sanitize_text("text").alias("text"))
        rows_ddl = (
            packed_docs.select(array("row").alias("rows")).schema.toNullable().toDDL()
        )
        buckets_for_size = min(estimated_bytes(docs) // _BYTES_PER_BUCKET, _MAX_BUCKETS)
        n_buckets = max(buckets_for_size, 4 * get_shuffle_partitions(docs.sparkSession))

        schema = f"{rows_ddl}, parts array<struct<bucket: int, terms: string>>, indptr array<int>"
        build = partial(_build_local_shards, n_buckets=n_buckets)
        local_shards = map_text_batches(
            packed_docs, build, f"{schema}, codes binary, counts binary", shard_bytes
        )
        # Materialize first so that shard ids stay stable if tasks are retried later.
        local_shards = materialize(
            local_shards.withColumn("shard", monotonically_increasing_id())
        )
        term_ids = materialize_with_cleanup(
            docs.sparkSession, lambda: _assign_term_ids(local_shards, n_buckets)
        )

        ids_by_shard = term_ids.groupBy("shard").agg(
            expr("flatten(sort_array(collect_list(struct(bucket, ids))).ids) as ids")
        )
        shards = local_shards.drop("parts").join(
            ids_by_shard.hint("merge"), "shard", "left"
        )
        dictionary = term_ids.selectExpr(
            "*", "posexplode(new_terms) as (place, term)"
        ).selectExpr("term", f"(first_new + place) * {n_buckets} + bucket as term_id")
        schema = (
            f"{rows_ddl}, indptr array<int>, indices array<long>, counts array<int>"
        )
        return cls(dictionary, shards.mapInArrow(_remap_to_global_ids, schema))

    def row_totals(self) -> DataFrame:
        """Return each document's ``row``, row sum ``n_words`` and nonzero count ``n_distinct``."""
        nnz = "indptr[i + 1] - indptr[i]"
        row_sum = (
            f"aggregate(slice(counts, indptr[i] + 1, {nnz}), 0L, (sum, n) -> sum + n)"
        )
        totals = f"named_struct('row', row, 'n_words', {row_sum}, 'n_distinct', bigint({nnz}))"
        return self.shards.selectExpr(f"inline(transform(rows, (row, i) -> {totals}))")


def _build_local_shards(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Convert each batch to a shard whose ``codes`` index the concatenated terms of its ``parts``."""
    for batch in filter(len, batches):
        words = EncodedWords.of(batch["text"])
        parts, local_codes = _bucket_vocabulary(words.vocabulary, n_buckets)
        cell_keys = np.sort(words.text << 32 | local_codes[words.code])
        run_starts = np.flatnonzero(run_start_mask(cell_keys))
        unique_keys = cell_keys[run_starts]
        indptr = np.searchsorted(unique_keys >> 32, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "rows": _to_single_list_array(batch["row"]),
                "parts": _to_single_list_array(parts),
                "indptr": _to_single_list_array(indptr.astype(np.int32)),
                "codes": [unique_keys.astype("<u4").tobytes()],
                "counts": [
                    np.diff(run_starts, append=len(cell_keys)).astype("<i4").tobytes()
                ],
            }
        )


def _bucket_vocabulary(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[pa.StructArray, np.ndarray]:
    """Return each hash bucket's space-joined words, and each word's position in bucket order."""
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    bucket = (
        np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64) % n_buckets
    ).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    order = order[pc.binary_length(vocabulary).to_numpy()[order] > 0]
    positions = np.zeros(len(vocabulary), np.int64)
    positions[order] = np.arange(len(order))

    bucket_starts = np.flatnonzero(run_start_mask(bucket[order]))
    offsets = np.append(bucket_starts, len(order)).astype(np.int32)
    terms = pa.ListArray.from_arrays(offsets, vocabulary.cast(pa.string()).take(order))
    return (
        make_struct_array(
            bucket=bucket[order[bucket_starts]], terms=pc.binary_join(terms, " ")
        ),
        positions,
    )


def _assign_term_ids(local_shards: DataFrame, n_buckets: int) -> DataFrame:
    """Return each vocabulary part's global ``ids`` and the terms that first appear in that part.

    Ids are interleaved across buckets, so each bucket can assign them independently.
    """

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket, seen_terms = None, None
        for batch in filter(len, batches):
            bucket_starts = np.flatnonzero(
                run_start_mask(batch["bucket"].to_numpy())
            ).tolist()
            for parts in (
                batch[start:end]
                for start, end in pairwise([*bucket_starts, len(batch)])
            ):
                if (bucket := parts["bucket"][0].as_py()) != current_bucket:
                    current_bucket = bucket
                    seen_terms = pa.array([], pa.string())
                terms = pc.split_pattern(parts["terms"].cast(pa.string()), " ")
                encoded = pa.concat_arrays(
                    [seen_terms, terms.values]
                ).dictionary_encode()
                codes = encoded.indices.to_numpy().astype(np.int64)
                # Dictionary codes are assigned in order of first appearance.
                n_seen = np.append(0, np.maximum.accumulate(codes) + 1)
                n_seen = n_seen[len(seen_terms) + terms.offsets.to_numpy()]
                ids = codes[len(seen_terms) :] * n_buckets + bucket
                ids = pa.ListArray.from_arrays(terms.offsets, ids)
                new_terms = (n_seen - len(seen_terms)).astype(
                    np.int32
                ), encoded.dictionary[len(seen_terms) :]
                seen_terms = encoded.dictionary
                yield pa.record_batch(
                    {"bucket": parts["bucket"], "shard": parts["shard"], "ids": ids}
                    | {
                        "new_terms": pa.ListArray.from_arrays(*new_terms),
                        "first_new": n_seen[:-1],
                    }
                )

    parts = local_shards.selectExpr("shard", "inline(parts)")
    return (
        parts.repartition("bucket")
        .sortWithinPartitions("bucket", "shard")
        .mapInArrow(assign_ids, _TERM_IDS_SCHEMA)
    )


def _remap_to_global_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        term_ids = shard["ids"].flatten().to_numpy()
        id_order = np.argsort(term_ids)
        rank_by_code = np.empty_like(term_ids)
        rank_by_code[id_order] = np.arange(len(term_ids))

        ranks = rank_by_code[np.frombuffer(shard["codes"][0].as_buffer(), "<u4")]
        row_nnz = np.diff(shard["indptr"].flatten().to_numpy())
        order = np.argsort(np.repeat(np.arange(len(row_nnz)), row_nnz) << 32 | ranks)
        yield pa.record_batch(
            {
                "rows": shard["rows"],
                "indptr": shard["indptr"],
                "indices": _to_single_list_array(term_ids[id_order][ranks[order]]),
                "counts": _to_single_list_array(
                    np.frombuffer(shard["counts"][0].as_buffer(), "<i4")[order]
                ),
            }
        )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
