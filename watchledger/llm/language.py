"""Language identification with support for multilingual documents.

A document is modelled as a sequence of short monolingual segments. Character n-grams give the
likelihood of each segment under each language, and expectation-maximisation (EM) estimates the
document's language proportions from those. The selected set of languages maximises the likelihood
after a per-language penalty (based on Lui, Lau and Baldwin, TACL 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchledger.llm.batches import (
    SPACE,
    VocabularyCodePoints,
    EncodedWords,
    map_text_batches,
    apply_text_udf,
    run_start_mask,
    make_struct_array,
    sanitize_text,
    expand_struct,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_SMOOTHING = 0.01
_SEGMENT_LETTERS = 40
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character n-gram buckets."""

    languages: list[str]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class MixtureParams:
    """Parameters that control when a document is classified as multilingual.

    Attributes:
        penalty: Log-likelihood gain required to add a language, on top of the Bayesian
            information criterion (BIC) term of half the log of the segment count.
        tolerance: EM stops for a text once an iteration gains less log-likelihood than this.
    """

    penalty: float = 20.0
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if self.tolerance <= 0:
            raise ValueError("tolerance must be positive")


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on all rows with a ``text`` and a non-null ``lang``.

    Each language takes 0.5 MB, and more than ``max_languages`` raises ``ValueError``. Languages
    whose texts contain no letters are dropped. Rows are not deduplicated.
    """
    labelled_df = docs.select("lang", sanitize_text("text").alias("text")).dropna()
    names = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(names) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    totals = (
        map_text_batches(
            labelled_df, partial(_count_ngrams, names=names), "cell int, n long"
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(names), 1 << _BUCKET_BITS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    has_ngrams = counts.any(axis=1)
    frequencies = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    # Every language backs off to the same distribution, so unseen n-grams favour none of them.
    background = frequencies.sum(axis=0) / max(len(frequencies), 1) + 2.0**-_BUCKET_BITS
    log_probs = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background / 2)
    log_probs[:, 0] = 0
    return LanguageModel(
        [name for name, keep in zip(names, has_ngrams) if keep], log_probs
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, mixture: MixtureParams = MixtureParams()
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns, predicted from the full ``text``.

    ``languages`` lists the selected languages by descending share of the letters, with ties broken
    alphabetically, and ``lang_pred`` is the first of them. ``score`` is its share multiplied by the
    probability that this part of the text is classified correctly. If the text is null or has no
    letters, or the model has no languages, the result is ``und``, 0 and an empty list. Existing
    columns with the same names are overwritten.
    """
    return expand_struct(docs, _prediction_column(model, mixture))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    mixture: MixtureParams = MixtureParams(),
) -> DataFrame:
    """Return the rows that score at least ``min_score``, without adding columns.

    The default threshold keeps texts that are mostly in one language. A model with no languages
    cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(_prediction_column(model, mixture)["score"] >= min_score)


def _prediction_column(model: LanguageModel, mixture: MixtureParams) -> Column:
    return apply_text_udf(
        partial(_predict, model=model, mixture=mixture), _PREDICTION_SCHEMA, "text"
    )


@dataclass(frozen=True)
class _NGrams:
    """Hashed n-grams of a vocabulary's letter runs, each run padded with a space on both sides.

    Attributes:
        buckets: Hash bucket by n-gram length and code point position, or 0 if there is no n-gram.
        word: Word index of each position.
        letters: Number of letters in each word.
    """

    buckets: np.ndarray
    word: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _NGrams:
        code_points = VocabularyCodePoints.of(pc.utf8_lower(vocabulary))
        size = len(code_points.points)
        is_letter = np.strings.isalpha(code_points.characters)
        letter_mask = np.pad(is_letter, (0, _MAX_NGRAM_LENGTH))
        points = np.where(
            letter_mask,
            np.pad(code_points.points, (0, _MAX_NGRAM_LENGTH)),
            np.uint32(SPACE),
        )
        buckets = np.empty((_MAX_NGRAM_LENGTH, size), np.intp)
        hashes = np.zeros(size, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + points[offset : offset + size]) * _HASH_MULTIPLIER
            if offset < 2:
                is_valid = letter_mask[:size] | letter_mask[offset : offset + size]
            else:
                is_valid = is_valid & letter_mask[offset - 1 : offset - 1 + size]
            buckets[offset] = np.maximum(hashes >> (32 - _BUCKET_BITS), 1) * is_valid
        return cls(buckets, code_points.word, code_points.count(is_letter))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        words = EncodedWords.of(batch["text"])
        ngrams = _NGrams.of(words.vocabulary)
        languages = pc.index_in(
            batch["lang"], pa.array(names, batch["lang"].type)
        ).to_numpy()
        word_languages = languages[words.text]
        for language in set(languages.tolist()):
            codes = words.code[word_languages == language]
            occurrences = np.bincount(codes, minlength=len(words.vocabulary))[
                ngrams.word
            ]
            positions = np.flatnonzero(occurrences)
            for buckets in ngrams.buckets:
                bucket_counts = np.bincount(
                    buckets[positions], occurrences[positions], 1 << _BUCKET_BITS
                )
                counts[language] = counts.get(language, 0) + bucket_counts
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[1:]) + 1
        cells = (language << _BUCKET_BITS | buckets).astype(np.int32)
        yield pa.record_batch(
            {"cell": cells, "n": bucket_counts[buckets].astype(np.int64)}
        )


@dataclass(frozen=True)
class _Segments:
    """Whole-word segments of about ``_SEGMENT_LETTERS`` letters, for texts that contain letters.

    Attributes:
        log_likelihood: Indexed by language and segment, relative to the segment's most likely
            language.
        first: Index of each text's first segment.
        size: Number of segments in each text.
    """

    log_likelihood: np.ndarray
    letters: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, model: LanguageModel) -> _Segments | None:
        words = EncodedWords.of(texts)
        ngrams = _NGrams.of(words.vocabulary)
        has_letters = ngrams.letters[words.code] > 0
        text_idx = words.text[has_letters]
        codes = words.code[has_letters]
        if not len(codes) or not model.languages:
            return None
        letter_counts = ngrams.letters[codes]
        is_text_start = run_start_mask(text_idx)
        letter_offsets = np.cumsum(letter_counts) - letter_counts
        letter_offsets -= np.maximum.accumulate(letter_offsets * is_text_start)
        starts = np.flatnonzero(
            is_text_start | run_start_mask(letter_offsets // _SEGMENT_LETTERS)
        )

        log_likelihood = np.empty((len(model.languages), len(starts)))
        for row, log_probs in zip(log_likelihood, model.log_probabilities):
            word_log_probs = np.bincount(
                ngrams.word, log_probs[ngrams.buckets].sum(axis=0)
            )
            # Each letter is counted once per n-gram length, so rescale to avoid overconfidence.
            row[:] = np.add.reduceat(word_log_probs[codes], starts) / _MAX_NGRAM_LENGTH
        first_segment = np.flatnonzero(is_text_start[starts])
        return cls(
            np.maximum(log_likelihood - log_likelihood.max(axis=0), -500),
            np.add.reduceat(letter_counts, starts),
            text_idx[is_text_start],
            first_segment,
            np.diff(first_segment, append=len(starts)),
        )

    def by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first, axis=-1)

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.size, axis=-1)

    def maximise(
        self, likelihood: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit each text's mixture proportions over the given languages with EM.

        Convergence is checked per text, so results do not depend on the rest of the batch. Returns
        each language's responsibility for each segment, and each text's log-likelihood.
        """
        proportions = np.full((len(likelihood), len(self.size)), 1 / len(likelihood))
        responsibility = np.empty_like(likelihood)
        log_lik = np.full(len(self.size), -np.inf)
        texts = np.arange(len(self.size))
        segments = np.arange(likelihood.shape[1])
        while len(texts):
            sizes = self.size[texts]
            starts = np.cumsum(sizes) - sizes
            joint = likelihood[:, segments] * np.repeat(proportions, sizes, axis=1)
            evidence = joint.sum(axis=0)
            responsibility[:, segments] = posterior = joint / evidence
            new_log_lik = np.add.reduceat(np.log(evidence), starts)
            improving, log_lik[texts] = (
                new_log_lik - log_lik[texts] > tolerance,
                new_log_lik,
            )
            proportions = (
                np.add.reduceat(posterior, starts, axis=1)[:, improving]
                / sizes[improving]
            )
            proportions = np.maximum(proportions, 1e-12)
            texts = texts[improving]
            segments = segments[np.repeat(improving, sizes)]
        return responsibility, log_lik


def _select_languages(
    segments: _Segments, mixture: MixtureParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's languages ranked by weight, and responsibilities (0 if not selected)."""
    likelihood = np.exp(segments.log_likelihood)
    weights = segments.by_text(segments.maximise(likelihood, mixture.tolerance)[0])
    ranking = np.argsort(-weights, axis=0, kind="stable")
    likelihood = np.take_along_axis(likelihood, segments.spread(ranking), axis=0)

    penalty = mixture.penalty + np.log(segments.size) / 2
    best_score = np.full(len(segments.size), -np.inf)
    best_responsibility = np.zeros_like(likelihood)
    for n_languages in range(1, len(ranking) + 1):
        # Log-likelihood is at most 0, so stop once even a perfect fit cannot offset the penalty.
        if (best_score >= -n_languages * penalty).all():
            break
        responsibility, log_lik = segments.maximise(
            likelihood[:n_languages], mixture.tolerance
        )
        score = log_lik - n_languages * penalty
        np.copyto(
            best_responsibility[:n_languages],
            responsibility,
            where=segments.spread(score > best_score),
        )
        best_score = np.maximum(best_score, score)
    return ranking, best_responsibility


def _predict(
    texts: pa.Array, model: LanguageModel, mixture: MixtureParams
) -> pa.StructArray:
    names = pa.array([*model.languages, UNDETERMINED])
    shape = (len(texts), max(1, len(model.languages)))
    languages = np.full(shape, len(model.languages))
    shares = np.zeros(shape)
    score = np.zeros(len(texts))
    if segments := _Segments.of(texts, model):
        ranking, responsibility = _select_languages(segments, mixture)
        letter_counts = segments.by_text(responsibility * segments.letters)
        order = np.argsort(-letter_counts, axis=0, kind="stable")
        ranking = np.take_along_axis(ranking, order, axis=0)
        languages[segments.texts] = ranking.T
        shares[segments.texts] = np.take_along_axis(
            letter_counts / letter_counts.sum(axis=0), order, axis=0
        ).T

        top_responsibility = np.take_along_axis(
            responsibility, segments.spread(order[:1]), axis=0
        )
        candidate_log_lik = segments.by_text(
            segments.log_likelihood * top_responsibility
        )
        odds = np.exp(candidate_log_lik - candidate_log_lik.max(axis=0))
        confidence = np.take_along_axis(odds, ranking[:1], axis=0)[0] / odds.sum(axis=0)
        score[segments.texts] = shares[segments.texts, 0] * confidence

    is_selected = shares > 0
    entries = make_struct_array(
        lang=names.take(languages[is_selected]), share=shares[is_selected]
    )
    offsets = np.append(0, np.cumsum(is_selected.sum(axis=1))).astype(np.int32)
    return make_struct_array(
        lang_pred=names.take(languages[:, 0]),
        score=score,
        languages=pa.ListArray.from_arrays(offsets, entries),
    )
