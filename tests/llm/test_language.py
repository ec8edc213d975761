"""Test language identification on synthetic languages."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_records, values
from tests.llm.texts import EDGE_CASE_ROWS, SYLLABLES, documents, random_text
from watchledger.llm.language import (
    LanguageModel,
    MixtureParams,
    _predict,
    _Segments,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (n, random_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        (100, random_text(rng, 900, "bb"), None),
        (101, None, "aa"),
        (102, "1 2 3", "digits"),
    ]
    return fit_language_model(documents(spark, rows, "lang string"))


def test_fit_skips_languages_without_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_identifies_language_of_unseen_texts(spark, model):
    rng = Random(2)
    rows = [
        (n, random_text(rng, 1 + n, lang).upper(), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    for row in to_records(
        identify_languages(documents(spark, rows, "lang string"), model)
    ):
        assert row["languages"] == [{"lang": row["lang"], "share": 1}]
        assert row["lang_pred"] == row["lang"] and 0.9 < row["score"] <= 1


def test_estimates_language_shares_and_ignores_single_foreign_word(spark, model):
    rng = Random(3)
    word_counts = [
        {"aa": 300, "bb": 100},
        {"cc": 200, "aa": 150, "bb": 120},
        {"aa": 50, "cc": 5000},
    ]
    doc_sections = [
        {lang: random_text(rng, n, lang) for lang, n in counts.items()}
        for counts in word_counts
    ]
    texts = [" ".join(sections.values()) for sections in doc_sections] + [
        f"{random_text(rng, 200)} ung"
    ]
    docs = documents(spark, enumerate(texts))
    *mixed_rows, foreign_word_row = sorted(
        to_records(identify_languages(docs, model)), key=lambda row: row["doc_id"]
    )
    for row, sections in zip(mixed_rows, doc_sections):
        letter_counts = {
            lang: len(text.replace(" ", "")) for lang, text in sections.items()
        }
        shares = {
            lang: n / sum(letter_counts.values()) for lang, n in letter_counts.items()
        }
        assert {x["lang"]: x["share"] for x in row["languages"]} == pytest.approx(
            shares, abs=0.02
        )
        assert row["lang_pred"] == max(shares, key=shares.get)
        assert row["score"] == pytest.approx(max(shares.values()), abs=0.02)
    assert [x["lang"] for x in foreign_word_row["languages"]] == ["aa"]
    assert values(filter_by_language_score(docs, model), "doc_id") == [0, 2, 3]


def test_detects_mixture_of_all_model_languages(spark):
    rng = Random(4)
    alphabets = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop", "ee": "qrst"}

    def generate_text(lang, n_words):
        return " ".join(
            "".join(rng.choices(alphabets[lang], k=5)) for _ in range(n_words)
        )

    rows = [(n, generate_text(lang, 500), lang) for n, lang in enumerate(alphabets)]
    model = fit_language_model(documents(spark, rows, "lang string"))
    shares = {"aa": 0.4, "bb": 0.18, "cc": 0.16, "dd": 0.14, "ee": 0.12}
    text = " ".join(
        generate_text(lang, round(800 * share)) for lang, share in shares.items()
    )
    docs = documents(spark, [(1, text)])
    (row,) = to_records(identify_languages(docs, model))
    assert {x["lang"]: x["share"] for x in row["languages"]} == pytest.approx(
        shares, abs=0.01
    )
    assert row["score"] == pytest.approx(0.4, abs=0.01)
    assert filter_by_language_score(docs, model).isEmpty()


def reference_log_likelihood(likelihood, n_iterations=3000):
    proportions = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(n_iterations):
        joint = likelihood * proportions[:, None]
        proportions = (joint / joint.sum(axis=0)).mean(axis=1)
    return np.log(proportions @ likelihood).sum()


def test_selected_languages_match_exhaustive_search(model):
    rng = Random(5)
    texts = [
        " ".join(
            random_text(rng, rng.choice([0, 1, 3, 8, 90]), lang) for lang in SYLLABLES
        )
        + " kalo"
        for _ in range(40)
    ]
    for text, prediction in zip(
        texts, _predict(pa.array(texts), model, MixtureParams()).to_pylist()
    ):
        likelihood = np.exp(_Segments.of(pa.array([text]), model).log_likelihood)
        penalty = MixtureParams().penalty + np.log(likelihood.shape[1]) / 2
        subsets = (
            list(subset)
            for size in (1, 2, 3)
            for subset in combinations(range(3), size)
        )
        best = max(
            subsets,
            key=lambda subset: reference_log_likelihood(likelihood[subset], 100)
            - len(subset) * penalty,
        )
        assert {x["lang"] for x in prediction["languages"]} == {
            model.languages[n] for n in best
        }


def test_slow_mixture_fit_runs_to_convergence():
    likelihood = np.array([[1, 0.8], [0.8, 1]]).repeat([1080, 920], axis=1)
    segments = _Segments(
        np.log(likelihood), np.ones(2000), *np.array([[0], [0], [2000]])
    )
    assert (
        reference_log_likelihood(likelihood) - reference_log_likelihood(likelihood, 8)
        > 1
    )
    assert segments.maximise(likelihood, 1e-4)[1] == pytest.approx(
        reference_log_likelihood(likelihood), abs=0.02
    )


def test_breaks_ties_by_language_name(model):
    tied_model = LanguageModel(["one", "two"], model.log_probabilities[[0, 0]])
    (row,) = _predict(pa.array(["kalo mitu"]), tied_model, MixtureParams()).to_pylist()
    assert (row["lang_pred"], row["score"]) == ("one", 0.5)


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    actual = to_records(identify_languages(docs, model))
    assert len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"] != "und") == has_letter == bool(row["languages"])
        assert 0 <= row["score"] <= has_letter and row["a.b c"] == row["row"] == "extra"


def test_empty_model_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang string")
    model = fit_language_model(empty_df)
    docs = documents(spark, [(1, "kalo"), (2, "42"), (3, None)])
    assert identify_languages(empty_df, model).isEmpty()
    assert set(values(identify_languages(docs, model), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert values(filter_by_language_score(docs, model), "doc_id") == [1]


def test_fit_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")], "lang string"), 1
        )
