"""Byte-level BPE encoding with tiktoken and a local rank file, and decoding to raw bytes.

tiktoken encodes each match of the split pattern independently, so a text can be split at any
guaranteed match boundary without changing the token ids. Long texts are encoded in such chunks.
This bounds tiktoken's buffers and keeps long whitespace runs out of its regex engine, where they
cause a stack overflow.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from watchledger.llm.batches import apply_text_udf, make_struct_array, expand_struct

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern that the public 50k vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that are match boundaries of SPLIT_PATTERN in any context. Letters and punctuation are
# listed explicitly because the regex module and tiktoken may use different Unicode versions.
_SAFE_BOUNDARY = regex.compile(
    r"""(?<=\S)(?=\s)       # before white space
      | (?<=\s)(?=\s\S)     # before the last white space of a run
      | (?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])(?=[!-/:-@、。，])""",
    regex.VERBOSE,
)
_TRAILING_SPACE = regex.compile(r"\s*", regex.REVERSE)

_EMPTY_IDS = np.empty(0, np.uint32)


@dataclass(frozen=True)
class BytePairModel:
    """A BPE vocabulary of byte sequences, ranked by merge order.

    Attributes:
        unsplit: The same vocabulary without pre-tokenization, for text known to be a single match.
        part_chars: The length above which a text is chunked. It does not affect the token ids.
    """

    encoding: tiktoken.Encoding
    unsplit: tiktoken.Encoding
    part_chars: int

    @classmethod
    def load(cls, path: str | None = None, part_chars: int = 1 << 16) -> BytePairModel:
        """Load a rank file, by default from ``TOKENIZER_DIR``. Tasks receive a copy of the model.

        Each line holds a Base64-encoded token and its rank. A file missing any single-byte token
        is rejected, because some texts could not be encoded.
        """
        if part_chars < 1:
            raise ValueError("part_chars must be positive")
        contents = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        ).read_bytes()
        entries = map(bytes.split, filter(None, contents.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if missing_bytes := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the rank file has no token for the byte {missing_bytes[0]:#04x}"
            )
        encodings = (
            tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, "(?s).+")
        )
        return cls(*encodings, part_chars)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids_per_text = [
            np.concatenate(list(self._encoded_parts(text)))
            for text in texts.to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, ids_per_text)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([_EMPTY_IDS, *ids_per_text]).view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        decoded = (
            (
                self.encoding.decode_bytes(row.values.to_numpy().tolist())
                if row.is_valid
                else None
            )
            for row in ids
        )
        return pa.array(decoded, pa.binary())

    def _encoded_parts(self, text: str) -> Iterator[np.ndarray]:
        if len(text) <= self.part_chars:
            yield self.encoding.encode_to_numpy(text)
            return
        for chunk in split_at_safe_boundaries(text, self.part_chars):
            whitespace_start = _TRAILING_SPACE.match(chunk).start()
            yield self.encoding.encode_to_numpy(chunk[:whitespace_start])
            yield self.unsplit.encode_to_numpy(chunk[whitespace_start:])


def split_at_safe_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_size`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_size)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def encode_byte_pairs(
    docs: DataFrame, model: BytePairModel, decode: bool = False
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` for each row's ``text``, without truncation or a shuffle.

    The ids match tiktoken's exactly, and special-token strings are encoded as plain text. Null and
    empty texts have no ids. Rows are encoded independently, so duplicates are preserved and empty
    input gives empty output. Existing columns with the same names are replaced.

    Args:
        decode: Whether to also add ``decoded``, the ids decoded back to bytes, in the same pass.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        return make_struct_array(
            ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            **({"decoded": model.decode(ids)} if decode else {}),
        )

    schema = "ids array<int>, n_tokens long" + (", decoded binary" if decode else "")
    return expand_struct(docs, apply_text_udf(encode_batch, schema, "text"))


def decode_byte_pairs(ids: str | Column, model: BytePairModel) -> Column:
    """Decode an array of token ids to raw bytes.

    A null array gives null, null ids are skipped, and unknown ids raise an error. A token may end
    mid-character, so decoding only part of a text's ids may produce invalid UTF-8.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return arrow_udf(decode_batch, "binary")(array_compact(ids))
