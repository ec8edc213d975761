"""Test alignment against both tokenizer libraries on full texts, and bitmaps against counters."""

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, values
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    table,
)
from watchledger.llm.alignment import (
    Aligner,
    align_tokens,
    count_linked_pairs,
    score_links,
)
from watchledger.llm.bitmaps import BLOCK_BITS, Bitmaps
from watchledger.llm.byte_pairs import BytePairModel
from watchledger.llm.queries import tokenizer_alignment
from watchledger.llm.vocabularies import (
    DEFAULT_TOKENIZER,
    ByteLevelVocabulary,
    SentencePieceVocabulary,
)
from watchledger.session import configured

FRAGMENTS = [
    *" \n\x1c\x85\xa0 　'.7é漢▁\U0001f600",
    "  ",
    "'s",
    " the",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.characters(codec="utf-8"),
    max_size=12,
).map("".join)


@cache
def aligner():
    return Aligner(ByteLevelVocabulary.load(), SentencePieceVocabulary.load())


@cache
def byte_level():
    """Load the published byte-level tokenizer and the same vocabulary from its rank file."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return (
        tokenizer,
        BytePairModel.load(str(tokenizer_dir / "byte_bpe_50k.tiktoken")).encoding,
    )


def tokenize_with_both(text):
    """Return each tokenizer's token ids and bytes, or empty lists unless both are lossless."""
    (tokenizer, encoding), processor = byte_level(), aligner().b.model.processor
    a_ids = tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = processor.encode(text)
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(processor.id_to_piece, b_ids))
    ]
    tokenized = (a_ids, encoding.decode_tokens_bytes(a_ids)), (b_ids, b_bytes)
    is_lossless = text and all(
        b"".join(token_bytes) == f" {text}".encode() for _, token_bytes in tokenized
    )
    return tokenized if is_lossless else (([], []), ([], []))


def plain_alignment(text):
    (a_ids, a_bytes), (b_ids, b_bytes) = tokenize_with_both(text or "")
    a_ends, b_ends = (
        list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes)
    )
    links = Counter(
        (a_id, b_id)
        for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
    )
    groups = [
        "|".join(
            ",".join(map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)]))
            for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))
        )
        for start, end in pairwise([0, *sorted({*a_ends} & {*b_ends})])
    ]
    return {
        **{
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": links.total(),
        },
        "groups": ";".join(groups),
        "links": [
            {"a_id": x, "b_id": y, "n": n} for (x, y), n in sorted(links.items())
        ],
    }


def reference_link_scores(links_per_doc):
    doc_counts = Counter(
        (x["a_id"], x["b_id"]) for links in links_per_doc for x in links
    )
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for links in links_per_doc:
        scored = [
            (x["n"], doc_counts[x["a_id"], x["b_id"]], max_counts[x["a_id"]])
            for x in links
        ]
        yield {
            "n_best": sum(n for n, count, max_count in scored if count == max_count),
            "count_sum": sum(n * count for n, count, _ in scored),
        }


def reference_scored_rows(texts):
    rows = list(map(plain_alignment, texts))
    return list(
        map(
            dict.__or__, rows, reference_link_scores([row.pop("links") for row in rows])
        )
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5))
def test_alignments_match_reference_tokenizers(texts):
    actual = aligner().align(pa.array(texts, pa.string())).to_pylist()
    assert actual == list(map(plain_alignment, texts))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(0, 2**BLOCK_BITS - 1)),
        st.integers(1, 2**31 - 1),
    )
)
def test_merged_bitmaps_preserve_counts(counts):
    postings = np.array(
        [(*key_member, n) for key_member, n in counts.items()], np.int64
    ).reshape(-1, 3)
    shards = [Bitmaps.of(*postings[shard::2].T, 4).to_arrow() for shard in (0, 1)]
    merged = Bitmaps.from_arrow(pa.concat_arrays(shards), np.arange(8) % 4, 4).merged()
    actual = Counter()
    for key, member, weight in zip(*merged.postings()):
        actual[key, member] += weight
    assert actual == counts
    counts_by_key = [
        [n for (key, _), n in counts.items() if key == target_key]
        for target_key in range(4)
    ]
    assert merged.totals().tolist() == list(map(sum, counts_by_key))
    assert merged.members().totals().tolist() == list(map(len, counts_by_key))


def test_counts_and_scores_across_blocks_and_batches(spark):
    rng = Random(1)

    def random_links():
        pairs = {
            (rng.randrange(300), rng.randrange(4)) for _ in range(rng.randrange(4))
        }
        pairs |= {(7, 7), (7, 8)} if rng.random() < 0.5 else set()
        return [
            {"a_id": a, "b_id": b, "n": rng.choice([1, 2, 7, 1000])} for a, b in pairs
        ]

    rows = [(n, random_links()) for n in range(12_000)]
    docs = table(
        spark, rows, "number long, links array<struct<a_id: int, b_id: int, n: int>>"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}):
        scored_df = score_links(docs)
        pair_counts_df = count_linked_pairs(docs)
    expected = reference_link_scores([links for _, links in rows])
    assert_same_rows(
        scored_df, [{"number": n} | scores for n, scores in enumerate(expected)]
    )
    tied_counts = [x["n"] for _, links in rows for x in links if x["b_id"] == 7]
    assert values(pair_counts_df.filter("b_id = 7"), "n_docs", "n_links") == [
        (len(tied_counts), sum(tied_counts))
    ]
    assert values(pair_counts_df.filter("a_id = 7 and is_best"), "b_id") == [7, 8]


def test_handles_edge_case_rows(spark):
    rows = [
        (n, random_text(Random(n), 40, language))
        for n, language in enumerate(["aa", "bb", "cc"])
    ]
    rows += EDGE_CASE_ROWS
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    docs = documents(spark, rows).selectExpr("*", "1 as links", "2 as n_best")
    expected = reference_scored_rows(text for _, text in rows)
    assert_same_rows(
        score_links(align_tokens(docs, aligner())),
        [
            {"doc_id": n, "text": text} | extra_cols | row
            for (n, text), row in zip(rows, expected)
        ],
    )
    assert score_links(align_tokens(documents(spark, []), aligner())).isEmpty()


def test_rejects_tokenizer_that_drops_whitespace():
    with pytest.raises(ValueError):
        ByteLevelVocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_alignment_matches_reference_on_sample_data(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    expected = []
    for doc, row in zip(docs, reference_scored_rows(doc["text"] for doc in docs)):
        groups = row.pop("groups")
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        expected.append({"doc_id": doc["doc_id"], **row, "groups_sha256": digest})
    assert_same_rows(tokenizer_alignment(spark, str(data_dir / "sf0.001")), expected)
