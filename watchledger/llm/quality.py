"""Quality filtering with two heuristic rules and gradient-boosted trees over document statistics."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchledger.llm.batches import (
    SPACE,
    VocabularyCodePoints,
    EncodedWords,
    count_covering_ranges,
    apply_text_udf,
    safe_ratio,
    make_struct_array,
    expand_struct,
)
from watchledger.llm.boosting import (
    FALLING,
    FREE,
    RISING,
    BoostingParams,
    TreeEnsemble,
    fit_forest,
)
from watchledger.llm.corpus import sample_labelled_docs

# Model features and their monotonic constraints.
FEATURES = {
    "n_words": RISING,
    "mean_word_length": FREE,
    "words_per_line": FREE,
    "short_word_share": FREE,
    "distinct_word_share": FREE,
    "sentence_end_share": FREE,
    "letter_share": RISING,
    "digit_share": FREE,
    "capital_share": FALLING,
    "symbols_per_word": FALLING,
    "exclamations_per_word": FALLING,
    "duplicate_line_share": FALLING,
    "repeat_word_share": FALLING,
}

_SYMBOLS = "#*$%&|<>"
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a model of ``labels.quality`` on at most ``max_rows`` documents, joined on ``doc_id``.

    See :func:`~watchledger.llm.corpus.sample_labelled_docs` for null and duplicate handling. With
    no labels, every text scores 0.5, so only the heuristic rules reject documents.
    """
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features = apply_text_udf(
        lambda texts: make_struct_array(**_compute_text_stats(texts)[1]), schema, "text"
    )
    sample_df = expand_struct(
        sample_labelled_docs(docs, labels, "quality", max_rows), features
    )
    table = sample_df.drop("text").toArrow().sort_by("doc_id")
    return fit_forest(
        _build_feature_matrix(table),
        table["label"].to_numpy(),
        list(FEATURES.values()),
        boosting,
    )


def score_quality(
    docs: DataFrame,
    forest: TreeEnsemble,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add statistics, a quality score and a filter decision for each row's full ``text``.

    Added columns (these overwrite input columns with the same name):
        n_words, word_chars: Number of words, split on ASCII whitespace, and their total code points.
        n_symbols: Number of characters from ``#*$%&|<>``.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by trigrams that occur more than once.
        base_failed: Whether the text has too few words or too high a share of repeated words.
        kept: Whether the text passes both rules and ``quality_score`` is at least ``min_score``.

    Null text is treated as empty: its counts are 0 and it is rejected. Rows are scored independently.
    """
    score_fn = partial(_score_batch, forest, min_words, max_repeat_percent, min_score)
    return expand_struct(docs, apply_text_udf(score_fn, _QUALITY_SCHEMA, "text"))


def _score_batch(
    forest: TreeEnsemble,
    min_words: int,
    max_repeat_percent: int,
    min_score: float,
    texts: pa.Array,
) -> pa.StructArray:
    counts, features = _compute_text_stats(texts)
    n_words = counts["n_words"]
    score = forest.probabilities(_build_feature_matrix(features))
    fails_rules = (n_words < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * n_words
    )
    passes_filter = ~fails_rules & (score >= min_score)
    return make_struct_array(
        **counts, base_failed=fails_rules, kept=passes_filter, quality_score=score
    )


def _build_feature_matrix(columns: dict | pa.Table) -> np.ndarray:
    return np.column_stack([np.asarray(columns[name]) for name in FEATURES])


def _compute_text_stats(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Return the output counts and the ``FEATURES`` values for each text."""
    words = EncodedWords.of(texts)
    code_points = VocabularyCodePoints.of(words.vocabulary)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return words.total(code_points.count(mask))

    word_lengths = code_points.count(code_points.points != SPACE)
    n_words = words.count()
    word_chars = words.total(word_lengths)
    n_letters = count_chars(np.strings.isalpha(code_points.characters))
    n_symbols = count_chars(code_points.among(_SYMBOLS))
    n_repeat_words = _count_repeated_words(words)
    n_lines, n_dup_lines = _count_lines(texts)
    counts = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
    }
    features = {
        "n_words": n_words.astype(float),
        "mean_word_length": safe_ratio(word_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "short_word_share": safe_ratio(words.total(word_lengths <= 3), n_words),
        "distinct_word_share": safe_ratio(words.unique().count(), n_words),
        "sentence_end_share": safe_ratio(count_chars(code_points.among(".?")), n_words),
        "letter_share": safe_ratio(n_letters, word_chars),
        "digit_share": safe_ratio(
            count_chars(np.strings.isdigit(code_points.characters)), word_chars
        ),
        "capital_share": safe_ratio(
            count_chars(np.strings.isupper(code_points.characters)), n_letters
        ),
        "symbols_per_word": safe_ratio(n_symbols, n_words),
        "exclamations_per_word": safe_ratio(
            count_chars(code_points.among("!")), n_words
        ),
        "duplicate_line_share": safe_ratio(n_dup_lines, n_lines),
        "repeat_word_share": safe_ratio(n_repeat_words, n_words),
    }
    return {name: count.astype(np.int64) for name, count in counts.items()}, features


def _count_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    counts = np.zeros((len(texts), 2), np.int64)
    for index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts[index] = len(lines), len(lines) - len(set(lines))
    return counts.T


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    The count is exact: n-grams are extended one word at a time and dictionary-encoded again after
    each step. Those that occur only once are pruned.
    """
    starts = np.flatnonzero(words.text[:-2] == words.text[2:])
    ngram_ids = words.text[starts]
    for offset in range(3):
        ngram_keys = pa.array(ngram_ids << 32 | words.code[starts + offset])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return words.count(count_covering_ranges(starts, starts + 3, len(words.code)) > 0)
