"""Write token ids as binary shards in training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each
sequence a *slot* (its position in training order), and shard k stores the k-th range of slots as
raw integers. A trainer reads the files sequentially and can resume from any slot with one seek.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, shiftright

from watchledger.files import Folder
from watchledger.llm.shingles import mix64
from watchledger.scratch import materialize_with_cleanup, materialize, scratch_scope

MANIFEST = "manifest.json"

_FEISTEL_ROUNDS = 6
# Number of leading hash bits that select a document's bucket (``stretch``) in the token stream.
_HASH_BUCKET_BITS = 16

_INDEX_SCHEMA = (
    "slot long, sequence long, shard string, byte_offset long, n_tokens long, crc32 long, "
    "doc_ids array<long>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Size, encoding and shuffle settings for the shards.

    Attributes:
        id_type: NumPy dtype of a token id, in both the input and the shard files.
        pad_id: Token id used to pad the last sequence of the token stream.
        key: Shuffle seed. The same documents and key produce identical bytes on any cluster.
    """

    sequence_length: int = 2048
    sequences_per_shard: int = 8192
    id_type: str = "<u2"
    pad_id: int = 0
    key: int = 0

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, index_in_shard = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", index_in_shard * self.stride


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` without a lookup table.

    A Feistel network permutes a domain of even bit width, smaller than four times ``size``.
    Out-of-range results are permuted again until they are in range (cycle walking; Black and
    Rogaway, CT-RSA 2002).
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = mix64(np.arange(_FEISTEL_ROUNDS, dtype=np.uint64), key)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right ^ round_key) & mask
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def write_shards(
    tokens: DataFrame, path: str, layout: ShardLayout = ShardLayout(), waves: int = 3
) -> DataFrame:
    """Write ``tokens`` (``doc_id`` and binary ``ids``) to a new directory and return the index.

    The index is stored alongside the shards and has one row per sequence: ``slot``, ``sequence``
    (its position in the token stream), ``shard``, ``byte_offset``, ``n_tokens`` excluding padding,
    the ``crc32`` of its bytes and the ``doc_ids`` it contains. All rows are written, including
    duplicates and rows with a null ``doc_id``. Null or empty ``ids`` add no tokens, and empty input
    produces a manifest with no shards. Other columns are ignored, regardless of their names.

    Shard writes are atomic and deterministic, so tasks are safe to retry. The manifest is written
    last. Shards are written in ``waves`` passes, each of which scans the tokens once and shuffles
    only the data for its own shards.
    """
    spark = tokens.sparkSession
    folder = Folder(spark, path)
    if folder.last_name("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    with scratch_scope(spark):
        positioned_df, n_tokens = _assign_token_offsets(tokens, layout)
        n_sequences = -(-n_tokens // layout.sequence_length)
        n_shards = -(-n_sequences // layout.sequences_per_shard)
        pieces = _split_at_sequence_boundaries(positioned_df, n_sequences, layout)
        index_df = spark.createDataFrame([], _INDEX_SCHEMA).limit(0)
        for shard_bounds in pairwise(
            sorted({n_shards * wave // waves for wave in range(waves + 1)})
        ):
            write_fn = partial(
                _write_shard_range, pieces, range(*shard_bounds), folder.uri(), layout
            )
            index_df = index_df.union(materialize_with_cleanup(spark, write_fn))
        index_df.write.parquet(f"{folder.path}/index")
    totals = {"n_tokens": n_tokens, "n_sequences": n_sequences}
    folder.create_text(MANIFEST, json.dumps({"layout": asdict(layout), **totals}))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.path}/index")


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from a completed shard directory in training order, from ``first_slot`` on.

    Does not require Spark.
    """
    fs, root = _resolve_file_system(path)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as stream:
        manifest = json.loads(stream.read())
    layout = ShardLayout(**manifest["layout"])
    locations = map(layout.locate, range(first_slot, manifest["n_sequences"]))
    for shard, shard_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{root}/{shard}") as stream:
            for _, offset in shard_locations:
                yield np.frombuffer(
                    stream.read_at(layout.stride, offset), layout.id_type
                )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    if not urlsplit(path).scheme:
        return FileSystem.from_uri(Path(path).absolute().as_uri())
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _assign_token_offsets(
    tokens: DataFrame, layout: ShardLayout
) -> tuple[DataFrame, int]:
    """Assign each document a ``start`` offset in the hash-ordered token stream and count the tokens.

    Prefix sums are computed within each hash bucket (``stretch``). Only the bucket totals, whose
    number is bounded, are collected to the driver.
    """
    preceding_window = (
        "over (partition by stretch order by rank, doc_id"
        " rows between unbounded preceding and 1 preceding)"
    )
    bucketed_df = materialize_with_cleanup(
        tokens.sparkSession,
        lambda: tokens.selectExpr(
            "bigint(doc_id)", "ids", "xxhash64(doc_id, ids) as rank"
        )
        .withColumn("size", expr(f"length(ids) div {layout.id_bytes}"))
        .filter("size > 0")
        .withColumn("stretch", shiftright("rank", 64 - _HASH_BUCKET_BITS))
        .withColumn("start", expr(f"coalesce(sum(size) {preceding_window}, 0)"))
        .drop("rank"),
    )
    totals = (
        bucketed_df.groupBy("stretch")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("stretch")
    )
    sizes = totals["size"].to_numpy()
    offsets = pa.table(
        {"stretch": totals["stretch"], "offset": np.cumsum(sizes) - sizes}
    )
    offsets = materialize(tokens.sparkSession.createDataFrame(offsets))
    joined_df = bucketed_df.join(broadcast(offsets), "stretch")
    return joined_df.selectExpr(
        "doc_id", "ids", "size", "start + offset as start"
    ), int(sizes.sum())


def _split_at_sequence_boundaries(
    positioned_df: DataFrame, n_sequences: int, layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries and tag each piece with its sequence's slot."""

    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permute(sequences.to_numpy(), n_sequences, layout.key))

    length = layout.sequence_length
    id_bytes = layout.id_bytes
    sequence_expr = f"explode(sequence(start div {length}, (start + size - 1) div {length})) as sequence"
    substring_args = f"int((at - start) * {id_bytes}) + 1, int(((sequence + 1) * {length} - at) * {id_bytes})"
    return (
        positioned_df.selectExpr("*", sequence_expr)
        .withColumn("at", expr(f"greatest(start, sequence * {length})"))
        .selectExpr(
            "doc_id", "sequence", "at", f"substring(ids, {substring_args}) as ids"
        )
        .withColumn(
            "slot", arrow_udf(assign_slots, "long").asNondeterministic()("sequence")
        )
    )


def _write_shard_range(
    pieces: DataFrame, shards: range, uri: str, layout: ShardLayout
) -> DataFrame:
    """Return the index for a range of shards. Evaluating it writes the files, one shard per task."""
    shard_id = expr(f"slot div {layout.sequences_per_shard}")
    return (
        pieces.filter(shard_id.between(shards[0], shards[-1]))
        .repartitionById(len(shards), (shard_id - shards[0]).cast("int"))
        .sortWithinPartitions("slot", "at")
        .mapInArrow(partial(_write_files, uri=uri, layout=layout), _INDEX_SCHEMA)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(uri)
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type).tobytes()
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for shard, shard_pieces in groupby(
        pieces, lambda piece: layout.locate(piece["slot"])[0]
    ):
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        index_rows = []
        doc_ids = []
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for (slot, sequence), sequence_pieces in groupby(
                shard_pieces, itemgetter("slot", "sequence")
            ):
                source_doc_ids, token_chunks = zip(
                    *map(itemgetter("doc_id", "ids"), sequence_pieces)
                )
                ids = b"".join(token_chunks)
                padded = ids + padding[len(ids) :]
                stream.write(padded)
                doc_ids.append(source_doc_ids)
                index_rows.append(
                    {
                        "slot": slot,
                        "sequence": sequence,
                        "shard": shard,
                        "byte_offset": layout.locate(slot)[1],
                        "n_tokens": len(ids) // layout.id_bytes,
                        "crc32": zlib.crc32(padded),
                    }
                )
        fs.move(temp_path, f"{root}/{shard}")
        source_doc_ids = pa.array(doc_ids, pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pylist(index_rows).append_column(
            "doc_ids", source_doc_ids
        )
