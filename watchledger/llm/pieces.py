"""SentencePiece encoding backed by a lookup table of distinct chunks, and decoding.

SentencePiece replaces spaces with a marker. If no piece has a marker after another character, a
text splits into *chunks* (a run of markers and the following word) that are segmented
independently. Most chunks repeat, so each is segmented once and its ids are joined back to every
occurrence.

The table is built in two stages. Spark counts the chunks in the corpus, and the frequent ones are
segmented once and broadcast. Each worker then caches other chunks in its local copy as it
encounters them: a shuffle join for those would move every document's ids across the network just to
save a few segmentations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, col, expr

from watchledger.llm.batches import (
    distinct,
    map_text_batches,
    apply_text_udf,
    make_struct_array,
    sanitize_text,
    expand_struct,
)
from watchledger.scratch import materialize_with_cleanup, scratch_scope

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_IDS_TYPE = pa.list_(pa.int32())
_EMPTY_CHUNK_TABLE = pa.schema({"chunk": pa.string(), "ids": _IDS_TYPE}).empty_table()
_MAX_SHARED_CHUNK_LENGTH = 64
_MAX_CACHE_ENTRIES = 300_000
_SLICE_BYTES = 6 << 20
_CHUNKS_PER_CALL = 16

# Appended to a serialised model, this protobuf field overrides the normaliser's settings: no
# character map, no leading marker, no trimming. Chunks are already normalised.
_NORMALISER_OFF = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Prefix of the serialised settings of an identity normaliser.
_NO_CHARACTER_MAP = b"\x0a\x08identity\x12\x00"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model.

    Attributes:
        segmenter: The same model with normalisation disabled, for already normalised text.
        marked, blank: Masks by id of the pieces that start with a marker or contain only markers.
        only_marks_spaces: Whether normalisation only inserts space markers, so it can run in Arrow.
    """

    processor: sentencepiece.SentencePieceProcessor
    segmenter: sentencepiece.SentencePieceProcessor
    marked: np.ndarray
    blank: np.ndarray
    only_marks_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, by default from ``TOKENIZER_DIR``. Tasks receive a serialised copy.

        Raises ``ValueError`` if any piece spans two words.
        """
        model_proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        ).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        pieces = processor.id_to_piece(list(range(len(processor))))
        if _SPACE_MARKER not in pieces:
            raise ValueError("the model has no piece for the white-space marker")
        for piece in pieces:
            if _SPACE_MARKER in piece.lstrip(_SPACE_MARKER):
                raise ValueError(f"the piece {piece!r} crosses a white-space marker")
        segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto + _NORMALISER_OFF
        )
        marker_flags = np.array(
            [
                (piece.startswith(_SPACE_MARKER), piece.endswith(_SPACE_MARKER))
                for piece in pieces
            ]
        )
        marks_spaces = processor.normalize(" a  b") == "  a  b".replace(
            " ", _SPACE_MARKER
        )
        return cls(
            processor,
            segmenter,
            *marker_flags.T,
            marks_spaces and _NO_CHARACTER_MAP in model_proto,
        )

    def normalise(self, texts: pa.Array) -> pa.Array:
        if not self.only_marks_spaces:
            return pa.array(
                map(self.processor.normalize, texts.to_pylist()), pa.string()
            )
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        prefixed = pc.binary_join_element_wise(prefix, texts.cast(pa.string()), "")
        return pc.replace_substring(prefixed, " ", _SPACE_MARKER)

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks, returned as zero-copy views of the normalised text."""
        normalised = self.normalise(texts)
        _, offsets, data = normalised.buffers()
        text_offsets = np.frombuffer(offsets, np.int32, len(normalised) + 1)
        utf8 = np.frombuffer(data, np.uint8, text_offsets[-1])
        marker = _SPACE_MARKER.encode()
        marker_pos = np.flatnonzero(utf8 == marker[0]).astype(np.int32)
        marker_pos = marker_pos[
            (utf8[marker_pos + 1] == marker[1]) & (utf8[marker_pos + 2] == marker[2])
        ]
        is_run_start = np.diff(marker_pos, prepend=-1 - len(marker)) > len(marker)
        chunk_offsets = distinct(
            np.concatenate([text_offsets, marker_pos[is_run_start]])
        )
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(chunk_offsets, text_offsets).astype(np.int32), chunks
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk.

        The overhead of a library call exceeds the cost of encoding a word, so chunks are batched
        and their ids are split at the start of each marker run. Chunks that lack such a boundary
        are encoded individually.
        """
        is_batchable = pc.and_not(
            pc.starts_with(chunks, _SPACE_MARKER), pc.ends_with(chunks, _SPACE_MARKER)
        )
        is_standalone = ~is_batchable.to_numpy(zero_copy_only=False)
        is_batch_start = (
            is_standalone
            | np.roll(is_standalone, 1)
            | (np.arange(len(chunks)) % _CHUNKS_PER_CALL == 0)
        )
        batch_texts = pc.binary_join(
            _split_into_runs(chunks, is_batch_start), ""
        ).to_pylist()
        batch_ids = pa.array(
            self.segmenter.encode(batch_texts, num_threads=1), _IDS_TYPE
        )
        ids = batch_ids.values.to_numpy()
        is_chunk_start = self.marked[ids] & ~np.roll(self.blank[ids], 1)
        is_chunk_start[batch_ids.offsets.to_numpy()[:-1]] = True
        return _split_into_runs(batch_ids.values, is_chunk_start)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = (
            (
                self.processor.decode(row.values.to_numpy().tolist())
                if row.is_valid
                else None
            )
            for row in ids
        )
        return pa.array(decoded, pa.string())


def find_frequent_chunks(
    docs: DataFrame, model: PieceModel, max_chunks: int = 400_000
) -> pa.Table:
    """Return a (``chunk``, ``ids``) table of up to ``max_chunks`` of the most frequent chunks.

    Chunks longer than 64 bytes are excluded to bound the table's size.
    """

    def add_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("ids", model.segment(batch["chunk"]))
            for batch in batches
        )

    spark = docs.sparkSession
    texts_df = docs.select(sanitize_text("text").alias("text"))
    count_fn = partial(_count_chunks, model=model)
    partial_counts_df = map_text_batches(
        texts_df, count_fn, "chunk string, n long", _SLICE_BYTES
    )
    with scratch_scope(spark):
        totals_df = partial_counts_df.groupBy("chunk").agg(F.sum("n").alias("n"))
        counts_df = materialize_with_cleanup(spark, lambda: totals_df.filter("n > 1"))
        counts_df = counts_df.withColumn("level", expr("int(8 * log2(n))"))
        levels, remaining = [], max_chunks
        for level, n_chunks in sorted(
            counts_df.groupBy("level").count().collect(), reverse=True
        ):
            remaining -= n_chunks
            if remaining >= 0:
                levels.append(level)
        frequent_df = counts_df.filter(col("level").isin(levels)).select("chunk")
        chunk_table = frequent_df.mapInArrow(
            add_token_ids, "chunk string, ids array<int>"
        ).toArrow()
    return chunk_table.cast(_EMPTY_CHUNK_TABLE.schema)


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    chunk_table: pa.Table = _EMPTY_CHUNK_TABLE,
    packed_as: str | None = None,
    decode: bool = False,
) -> DataFrame:
    """Tokenise each row's full ``text``, adding ``ids`` (with BOS and EOS) and ``n_tokens``.

    The ids match the sentencepiece library exactly. Null text is treated as empty, rows are encoded
    independently, and existing columns with the same names are overwritten. Empty input produces
    empty output.

    Args:
        chunk_table: Output of :func:`find_frequent_chunks` for this or a similar corpus. It only
            affects performance, never the result.
        packed_as: A NumPy dtype such as ``<u2``, to return the ids as bytes instead of an array.
        decode: Whether to also add ``decoded``, the text decoded from the ids, in the same pass.
    """
    if packed_as and len(model.processor) - 1 > np.iinfo(packed_as).max:
        raise ValueError(f"the model's ids do not fit {packed_as}")
    # Workers reuse their copy of a broadcast variable, so cached entries persist across tasks.
    cache_bc = docs.sparkSession.sparkContext.broadcast([chunk_table.combine_chunks()])

    def encode(texts: pa.Array) -> pa.StructArray:
        ids, cache_bc.value[0] = _assemble_token_ids(
            model.chunks(texts), cache_bc.value[0], model
        )
        return make_struct_array(
            ids=_pack_ids(ids, packed_as) if packed_as else ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            **({"decoded": model.decode(ids)} if decode else {}),
        )

    schema = f"ids {'binary' if packed_as else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if decode else ""
    return expand_struct(docs, apply_text_udf(encode, schema, "text", _SLICE_BYTES))


def decode_ids(ids: str | Column, model: PieceModel) -> Column:
    """Decode an id array to text, skipping null, BOS and EOS ids. A null array decodes to null."""

    def decode(id_arrays: pa.Array) -> pa.Array:
        return model.decode(id_arrays)

    return arrow_udf(decode, "string")(array_compact(ids))


def _split_into_runs(values: pa.Array, is_run_start: np.ndarray) -> pa.ListArray:
    offsets = np.append(np.flatnonzero(is_run_start), len(values))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _count_chunks(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Count chunks per batch. Singletons are kept because they may also occur in other batches."""
    for batch in batches:
        chunks, counts = model.chunks(batch["text"]).values.value_counts().flatten()
        counts_batch = pa.record_batch({"chunk": chunks, "n": counts})
        yield counts_batch.filter(_is_short(chunks))


def _is_short(chunks: pa.Array) -> np.ndarray:
    return pc.binary_length(chunks).to_numpy() <= _MAX_SHARED_CHUNK_LENGTH


def _is_cacheable(chunks: pa.Array, counts: np.ndarray) -> np.ndarray:
    return (counts > 1) & _is_short(chunks)


def _assemble_token_ids(
    chunks: pa.ListArray, cache: pa.Table, model: PieceModel
) -> tuple[pa.ListArray, pa.Table]:
    """Return each text's token ids, and the cache extended with new chunks that repeat."""
    dict_encoded = pa.concat_arrays(
        [*cache["chunk"].chunks, chunks.values]
    ).dictionary_encode()
    codes = dict_encoded.indices.to_numpy()[len(cache) :]
    new_chunks = dict_encoded.dictionary[len(cache) :]
    new_ids = model.segment(new_chunks)
    bos_eos = (model.processor.bos_id(), model.processor.eos_id())
    special_ids = pa.array(
        [[token_id] if token_id >= 0 else [] for token_id in bos_eos], _IDS_TYPE
    )
    ids_by_code = pa.concat_arrays([*cache["ids"].chunks, new_ids, special_ids])

    text_offsets = chunks.offsets.to_numpy()
    n_texts = len(chunks)
    special_codes = np.tile([len(ids_by_code) - 2, len(ids_by_code) - 1], n_texts)
    joined = ids_by_code.take(
        np.insert(codes, np.repeat(text_offsets, 2)[1:-1], special_codes)
    )
    offsets = joined.offsets.take(text_offsets + 2 * np.arange(n_texts + 1))

    if len(cache) < _MAX_CACHE_ENTRIES:
        counts = np.bincount(codes, minlength=len(dict_encoded.dictionary))[
            len(cache) :
        ]
        new_entries = pa.table([new_chunks, new_ids], schema=cache.schema)
        cache = pa.concat_tables(
            [cache, new_entries.filter(_is_cacheable(new_chunks, counts))]
        )
    return pa.ListArray.from_arrays(offsets, joined.values), cache.combine_chunks()


def _pack_ids(ids: pa.ListArray, dtype: str) -> pa.Array:
    values = ids.values.to_numpy().astype(dtype)
    offsets = ids.offsets.to_numpy() * np.int32(values.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)
