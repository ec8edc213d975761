"""Utilities for processing Arrow batches of text in Spark tasks, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SPACE = ord(" ")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6_000_000
_SLICE_BYTES = 2 << 20


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of rows whose sizes sum to about ``target_size``. Rows are never split."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches sliced by ``text`` size to bound task memory."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[s]
            for batch in batches
            for s in _slice_texts(batch["text"], slice_bytes)
        )
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured, as each batch is buffered several times.

    Spark reads the setting at execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory, or reused workers would retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _slice_texts(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    text_col: str | Column,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF, returning one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[s]) for s in _slice_texts(texts, slice_bytes))
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic, or filter pushdown below the projection would evaluate the UDF twice.
    return arrow_udf(process_batches, schema).asNondeterministic()(
        sanitize_text(text_col)
    )


def apply_row_udf(func: Callable, schema: str, *columns: str | Column) -> Column:
    """Apply a row-at-a-time function to the given columns as an Arrow UDF."""
    result_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*arrays))
        return pa.array(results, result_type)

    return arrow_udf(process_batch, schema).asNondeterministic()(*columns)


def expand_struct(df: DataFrame, fields: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names."""
    nested_df = df.select(struct("*").alias("row"), fields.alias("added"))
    added_names = {name.lower() for name in nested_df.schema["added"].dataType.names}
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_names
    )
    return nested_df.select(*passthrough_cols, "added.*")


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the values between adjacent offsets as binary, which Spark moves much faster than arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_arrays(
    packed: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets serialized by :func:`pack_arrays`."""
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
    return values, np.append(
        0, np.cumsum(pc.binary_length(packed).to_numpy()) // values.itemsize
    )


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def count_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open ranges that cover each position below ``size``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts elementwise, treating a zero denominator as 1 so that 0 / 0 is 0."""
    return numerator / np.maximum(denominator, 1)


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a batch of texts, in order.

    A word is a run of characters other than ASCII whitespace. Per-word values are computed once
    for each vocabulary entry and then looked up by code.

    Attributes:
        text: For each word, the index of its text.
        code: For each word, its index in the vocabulary.
    """

    text: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
        codes = encoded.indices.to_numpy()[is_nonempty].astype(np.int64)
        return cls(text_indices, codes, encoded.dictionary, len(texts))

    def count(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or the sum of its word weights if given."""
        return np.bincount(self.text, weights, self.n_texts)

    def total(self, values_by_code: np.ndarray) -> np.ndarray:
        """Look up each word's value by its code and sum the values per text."""
        return self.count(values_by_code[self.code])

    def unique(self) -> EncodedWords:
        """Deduplicate the words within each text. Word order is not preserved."""
        pairs = distinct(self.text << 32 | self.code)
        return EncodedWords(
            pairs >> 32, pairs & 0xFFFFFFFF, self.vocabulary, self.n_texts
        )


@dataclass(frozen=True)
class VocabularyCodePoints:
    """The concatenated code points of a vocabulary, with each word prefixed by a space.

    Attributes:
        word: For each code point, the index of its word. A space belongs to the following word.
    """

    points: np.ndarray
    word: np.ndarray
    n_words: int

    @classmethod
    def of(cls, vocabulary: pa.Array) -> VocabularyCodePoints:
        prefixed = pc.utf8_replace_slice(vocabulary.cast(pa.string()), 0, 0, " ")
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(prefixed)], prefixed), ""
        )[0].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        return cls(code_points, np.cumsum(code_points == SPACE) - 1, len(vocabulary))

    @property
    def characters(self) -> np.ndarray:
        """The code points as single-character strings, for use with ``numpy.strings`` predicates."""
        return self.points.view("<U1")

    def among(self, characters: str) -> np.ndarray:
        return np.isin(self.points, [ord(character) for character in characters])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the code points selected by ``mask`` in each word."""
        return np.bincount(self.word[mask], minlength=self.n_words)
