"""Test toxicity scoring. The toxic text is synthetic: mild insults and invented slurs."""

import re
from collections import Counter
from math import log
from random import Random

import pyarrow as pa
import pytest

from tests.helpers import to_records, values
from tests.llm.texts import EDGE_CASE_ROWS, documents, random_words
from watchledger.llm.toxicity import (
    FEATURES,
    INSULTS,
    _extract_features,
    fit_toxicity,
    score_toxicity,
)


def labelled(seed, count):
    """Generate labelled rows: 10% contain known insults and 10% words with an unlisted toxic stem."""
    rng, rows = Random(seed), []
    for n in range(count):
        words = random_words(rng, rng.randint(30, 120))
        if n % 10 == 0:
            words += rng.choices(["idiot,", "Loser", "stupid!"], k=3)
        if n % 10 == 1:
            words += [f"grox{word}" for word in random_words(rng, 3)]
        rng.shuffle(words)
        rows.append((n, " ".join(words), int(n % 10 < 2)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, labelled(1, 600) + [(*row, 0) for row in EDGE_CASE_ROWS], "toxic int"
    )
    return fit_toxicity(docs, docs)


def test_classifies_unseen_texts_using_known_insults_and_learned_terms(spark, model):
    scored_df = score_toxicity(documents(spark, labelled(2, 300), "toxic int"), model)
    assert (
        sum(
            label != predicted
            for label, predicted in values(scored_df, "toxic", "predicted")
        )
        <= 3
    )
    assert "grox" in model.lexicon.terms.to_pylist()


def terms_of(word):
    normalized = re.sub("[^a-z]", "", word.lower())
    return {
        f"{normalized}.",
        *(normalized[:length] for length in (4, 5, 6, 7) if len(normalized) >= length),
    }


def test_lexicon_and_features_match_reference(spark):
    rows = labelled(3, 200)
    docs = documents(spark, rows, "toxic int")
    clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
    for _, text, label in rows:
        counts_by_label[label].update(set().union(*map(terms_of, text.split())))
    base_rate = (toxic_counts.total() + 1) / (
        toxic_counts.total() + clean_counts.total() + 2
    )
    expected_weights = {}
    for term, n_toxic in toxic_counts.items():
        class_stats = ((n_toxic, base_rate), (clean_counts[term], 1 - base_rate))
        log_likelihood_ratio = sum(
            n * log(n / ((n_toxic + clean_counts[term]) * share))
            for n, share in class_stats
            if n
        )
        weight = log(
            (n_toxic / base_rate + 1) / (clean_counts[term] / (1 - base_rate) + 1)
        )
        if n_toxic > 1 and weight > 0 and log_likelihood_ratio >= 5:
            expected_weights[term] = weight
    lexicon = fit_toxicity(docs, docs).lexicon
    assert dict(zip(lexicon.terms.to_pylist(), lexicon.weight)) == pytest.approx(
        expected_weights
    )

    texts = [text for _, text, _ in rows]
    for text, actual in zip(
        texts, _extract_features(pa.array(texts), INSULTS, lexicon)
    ):
        words = text.split()
        weight = {
            word: max(expected_weights.get(term, 0) for term in terms_of(word))
            for word in words
        }
        expected = {
            "insult_density": sum(w.lower().strip(",!") in INSULTS for w in words)
            / len(words),
            "capital_rate": sum(map(str.isupper, text)) / sum(map(str.isalpha, text)),
            "punctuation_rate": text.count(",") / len(words),
            "weight_density_5": sum(weight.values()) / len(weight),
            "telling_density_5": sum(weight[word] >= 2 for word in words) / len(words),
            "top_weight_5": max(weight.values()),
        }
        assert {
            name: value for name, value in zip(FEATURES, actual) if name in expected
        } == pytest.approx(expected)
    with pytest.warns(UserWarning, match="3 most telling"):
        assert len(fit_toxicity(docs, docs, max_terms=3).lexicon.terms) == 3


def test_features_detect_obfuscated_and_targeted_insults(model):
    texts = [
        "You are a 1d10t",
        "so STUUUPID !",
        "you one two three four five fool",
        "in 2024 w*w",
    ]
    rows = [
        dict(zip(FEATURES, row))
        for row in _extract_features(pa.array(texts), INSULTS, model.lexicon)
    ]
    assert [row["insults"] for row in rows] == [1, 1, 1, 0]
    assert [row["aimed_density"] for row in rows] == [1 / 4, 0, 0, 0]
    assert [row["obfuscation_rate"] for row in rows] == [1 / 4, 1 / 3, 0, 1 / 3]
    assert rows[1]["capital_rate"] == 0.8 and rows[1]["exclamation_rate"] == 1 / 3


def test_handles_edge_case_rows(spark, model):
    actual = to_records(score_toxicity(documents(spark, EDGE_CASE_ROWS), model))
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] < 0.5 and row["predicted"] == 0 for row in actual)
    assert len({row["score"] for row in actual if not row["text"]}) == 1


def test_scores_zero_without_labels(spark):
    empty_df = documents(spark, [], "toxic int")
    model = fit_toxicity(empty_df, empty_df)
    assert score_toxicity(empty_df, model).isEmpty()
    assert values(
        score_toxicity(documents(spark, [(1, "you fool")]), model), "score"
    ) == [0]
