"""Test quality statistics against reference counts, and the classifier on synthetic low-quality text."""

import re
from collections import Counter
from random import Random

import pytest

from tests.helpers import to_records, values
from tests.llm.texts import EDGE_CASE_ROWS, documents, table, random_words
from watchledger.llm.corpus import sample_labelled_docs
from watchledger.llm.quality import fit_quality, score_quality

STYLES = [
    " ".join,
    " ".join,
    " | ".join,
    lambda words: "!! ".join(words).upper(),
    "### ".join,
]
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_styled_docs(seed, count):
    rng = Random(seed)
    return [
        (n, STYLES[n % 5](random_words(rng, rng.randint(60, 200))), int(n % 5 < 2))
        for n in range(count)
    ]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def forest(spark):
    docs = documents(spark, make_styled_docs(1, 200), "quality int")
    return fit_quality(docs, docs)


def test_counts_and_base_rules_match_reference(spark, forest):
    rng = Random(2)
    fragments = [
        "a",
        "b",
        "é#",
        "\U0001f600",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    boundary_texts = [
        " ".join(["x"] * repeats + random_words(rng, 50 - repeats))
        for repeats in (25, 26)
    ]
    rows = [*enumerate(texts + boundary_texts), *EDGE_CASE_ROWS]
    actual = to_records(score_quality(documents(spark, rows), forest))
    assert len(actual) == len(rows)
    for row in actual:
        expected = reference_counts(row["text"] or "")
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected
        assert row["base_failed"] == (
            expected[0] < 50 or 2 * expected[-1] > expected[0]
        )
        assert not (row["base_failed"] and row["kept"]) and row["score"] == "extra"


def test_classifies_unseen_documents_by_quality(spark, forest):
    scored_df = score_quality(
        documents(spark, make_styled_docs(3, 100), "quality int"), forest
    )
    assert set(values(scored_df, "quality", "kept")) == {(0, False), (1, True)}


def test_applies_only_base_rules_without_labels(spark):
    empty_df = documents(spark, [], "quality int")
    forest = fit_quality(empty_df, empty_df)
    assert score_quality(empty_df, forest).isEmpty()
    assert all(
        values(
            score_quality(
                documents(spark, make_styled_docs(4, 5), "quality int"), forest
            ),
            "kept",
        )
    )


def test_sample_is_bounded_and_has_one_row_per_labelled_id(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "e")]
    )
    labels = table(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, y int"
    )
    assert values(
        sample_labelled_docs(docs, labels, "y", 9), "doc_id", "label", "text"
    ) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    large_df = spark.range(5000).selectExpr("id as doc_id", "'x' as text", "1 as y")
    assert sample_labelled_docs(large_df, large_df, "y", 40).count() == 40
