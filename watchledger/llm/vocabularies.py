"""A common interface over tokenizer families: encode text to ids and decode ids to bytes."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from watchledger.llm.batches import SPACE, distinct
from watchledger.llm.pieces import PieceModel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_CHUNKS_PER_CALL = 256


def with_leading_space(texts: pa.Array) -> pa.StringArray:
    return pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")


@dataclass(frozen=True)
class Vocabulary(ABC):
    """A tokenizer that prepends a space to each text and whose tokens never cross word boundaries.

    Attributes:
        token_bytes: The bytes of each token, indexed by id.
    """

    token_bytes: pa.BinaryArray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to ids, without special tokens. Repeated chunks are segmented once."""
        chunks = self._chunks(texts)
        encoded = chunks.values.dictionary_encode()
        ids = self._segment(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.values)

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to the concatenated bytes of its tokens."""
        offsets = ids.offsets.to_numpy()
        tokens = self.token_bytes.take(ids.flatten())
        return concat_runs(tokens, offsets - offsets[0])

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's end offset in the concatenated bytes."""
        return np.cumsum(pc.binary_length(self.token_bytes).to_numpy()[ids])

    @abstractmethod
    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text, with its leading space, into chunks that no token crosses."""

    @abstractmethod
    def _segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk."""


@dataclass(frozen=True)
class ByteLevelVocabulary(Vocabulary):
    """Byte-level BPE loaded from a Hugging Face ``tokenizers`` file."""

    tokenizer: Tokenizer

    @classmethod
    def load(cls, path: str | None = None) -> ByteLevelVocabulary:
        """Load a tokenizer, by default from ``TOKENIZER_DIR``. Each task receives a copy.

        Special token strings are treated as plain text. Raises ``ValueError`` if the tokenizer has
        a normalizer, a different pre-tokenizer or non-special added tokens.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        config = json.loads(path.read_bytes())
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{path.name} is no plain byte-level tokenizer")
        plain_config = config | {
            "added_tokens": [],
            "truncation": None,
            "padding": None,
        }
        vocab = config["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        return cls(pa.array(token_bytes), Tokenizer.from_str(json.dumps(plain_config)))

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split at spaces not followed by whitespace, which always start a pre-tokenizer match."""
        _, offsets, data = with_leading_space(texts).buffers()
        text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        raw_bytes = np.frombuffer(data, np.uint8, text_offsets[-1])
        spaces = np.flatnonzero(
            (raw_bytes[:-1] == SPACE) & (raw_bytes[1:] > SPACE)
        ).astype(np.int32)
        spaces = spaces[~np.isin(raw_bytes[spaces + 1], _WHITESPACE_LEAD_BYTES)]
        chunk_offsets = distinct(np.concatenate([text_offsets, spaces]))
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(chunk_offsets, text_offsets).astype(np.int32), chunks
        )

    def _segment(self, chunks: pa.Array) -> pa.ListArray:
        words = chunks.to_pylist()
        batches = (
            words[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(words), _CHUNKS_PER_CALL)
        )
        encoded = (
            self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        chunk_ends = np.append(0, np.cumsum(pc.binary_length(chunks).to_numpy()))
        offsets = np.searchsorted(self.token_ends(ids), chunk_ends, side="right")
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


@dataclass(frozen=True)
class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model. The whitespace marker decodes to a space, and byte pieces to bytes."""

    model: PieceModel

    @classmethod
    def load(cls, path: str | None = None) -> SentencePieceVocabulary:
        model = PieceModel.load(path)

        def decode_token(token_id: int) -> bytes:
            piece = model.processor.id_to_piece(token_id)
            if model.processor.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

        return cls(pa.array(map(decode_token, range(len(model.processor)))), model)

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        return self.model.chunks(texts)

    def _segment(self, chunks: pa.Array) -> pa.ListArray:
        return self.model.segment(chunks)


def concat_runs(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive bounds, without copying them.

    ``values`` must be an unsliced string or binary array.
    """
    _, offsets, data = values.buffers()
    run_offsets = np.frombuffer(offsets, np.int32, len(values) + 1)[bounds]
    return pa.Array.from_buffers(
        values.type, len(run_offsets) - 1, [None, pa.py_buffer(run_offsets), data]
    )


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the bytes they encode. Printable bytes represent themselves."""
    unprintable = (
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 256))
