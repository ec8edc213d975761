"""Test byte-level BPE against a reference implementation, and check encode/decode round trips."""

import base64
import hashlib
import os
from dataclasses import replace
from functools import cache
from itertools import pairwise
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_records, values
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents, table
from watchledger.llm.byte_pairs import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    BytePairModel,
    decode_byte_pairs,
    encode_byte_pairs,
    split_at_safe_boundaries,
)
from watchledger.llm.queries import byte_pair_digests

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'.,#7٣aé漢の。、",
    "  ",
    "'s",
    "'re",
    "ll",
    "<|endoftext|>",
]
FRAGMENT_STRATEGY = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(FRAGMENT_STRATEGY, max_size=40).map("".join)

model = cache(BytePairModel.load)


@cache
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def merged_by_hand(match):
    """Merge the lowest-ranked adjacent pair until no merges remain, and return the token ids."""
    tokens = [match] if match in ranks() else [bytes([byte]) for byte in match]
    while merges := [
        (ranks()[a + b], i)
        for i, (a, b) in enumerate(pairwise(tokens))
        if a + b in ranks()
    ]:
        _, i = min(merges)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks()[token] for token in tokens]


def reference_token_ids(text):
    matches = regex.findall(SPLIT_PATTERN, text)
    return [rank for match in matches for rank in merged_by_hand(match.encode())]


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS, st.integers(1, 8))
def test_splitting_preserves_regex_matches_and_token_ids(text, part_chars):
    parts = list(split_at_safe_boundaries(text, part_chars))
    matches = [match for part in parts for match in regex.findall(SPLIT_PATTERN, part)]
    assert matches == regex.findall(SPLIT_PATTERN, text)
    ids = replace(model(), part_chars=part_chars).encode(pa.array([text]))
    assert ids.to_pylist() == [model().encoding.encode_ordinary(text)]


def test_splits_text_without_spaces():
    assert max(map(len, split_at_safe_boundaries("漢字の文。" * 1000, 100))) <= 105


def test_encodes_whitespace_run_exceeding_library_regex_limit():
    text = "a" + "\n" * 1_200_001 + "b"
    ids = model().encode(pa.array([text]))
    assert model().decode(ids).to_pylist() == [text.encode()]
    assert set(ids[0].as_py()) == set(reference_token_ids("a" + "\n" * 65 + "b"))


def test_handles_edge_case_rows(spark):
    actual = to_records(
        encode_byte_pairs(documents(spark, EDGE_CASE_ROWS), model(), decode=True)
    )
    assert values(actual, "doc_id", "text") == values(
        documents(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )
    for row in actual:
        text = row["text"] or ""
        assert row["ids"] == model().encoding.encode_ordinary(text)
        assert row["n_tokens"] == len(row["ids"]) and row["decoded"] == text.encode()
        assert all(
            row[name] == "extra" for name in CONFLICTING_COLUMNS if name != "ids"
        )
    assert encode_byte_pairs(documents(spark, []), model()).isEmpty()


def test_partial_utf8_sequences_decode_to_raw_bytes(spark):
    first, *rest = reference_token_ids("\U00010348")
    id_lists = [[first], [None, *rest], [], None]
    df = table(spark, enumerate(id_lists, 1), "n int, ids array<int>")
    decoded = values(
        df.withColumn("raw", decode_byte_pairs("ids", model())), "n", "raw"
    )
    assert rest and decoded[0][1] + decoded[1][1] == "\U00010348".encode()
    assert decoded[2:] == [(3, b""), (4, None)]


def test_rejects_rank_file_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="0x00"):
        BytePairModel.load(str(tmp_path / "ranks"))


def test_digests_match_reference_on_sample_data(spark, typical):
    texts = pd.read_parquet(f"{typical}/documents.parquet").set_index("doc_id").text
    actual = to_records(byte_pair_digests(spark, typical))
    assert len(actual) == len(texts)
    for row in actual:
        ids = reference_token_ids(text := texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
