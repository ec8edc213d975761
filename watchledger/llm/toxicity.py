"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of lexicon words, their proximity to second-person words, and rates of
capitals, punctuation and obfuscated spelling. A fixed list of insults is supplemented by a lexicon
mined from the labelled documents, so the model adapts to whichever languages are labelled.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, log, when

from watchledger.llm.batches import (
    SPACE,
    VocabularyCodePoints,
    EncodedWords,
    map_text_batches,
    apply_text_udf,
    safe_ratio,
    run_start_mask,
    make_struct_array,
    expand_struct,
)
from watchledger.llm.boosting import (
    FREE,
    RISING,
    BoostingParams,
    TreeEnsemble,
    IsotonicCalibrator,
    fit_forest,
)
from watchledger.llm.corpus import sample_labelled_docs
from watchledger.llm.shingles import Shingles, mix64
from watchledger.operators.keyed import first_per_key
from watchledger.operators.skew import get_shuffle_partitions
from watchledger.scratch import materialize_with_cleanup, scratch_scope

# Common English insults, in lower case.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "coward",
    "creep",
    "disgusting",
    "dumb",
    "fool",
    "freak",
    "garbage",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "liar",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "ugly",
    "useless",
    "worthless",
)

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "youre",
    "yourself",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "tes",
    "vous",
    "votre",
    "tú",
    "tus",
    "usted",
    "ustedes",
    "vosotros",
)

# Leetspeak characters and the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# A mined term is a whole word or a stem of one of these lengths. It contributes to the features of
# every confidence threshold that its log-likelihood ratio reaches.
_STEM_LENGTHS = (4, 5, 6, 7)
_CONFIDENCE_THRESHOLDS = (5.0, 10.0, 20.0)
_STRONG_TERM_WEIGHT = 2.0
_CONTEXT_WINDOW = 4
_NUM_FOLDS = 4

_STYLE_FEATURES = {
    "n_words": FREE,
    "insults": RISING,
    "insult_density": RISING,
    "second_person_density": FREE,
    "capital_rate": FREE,
    "exclamation_rate": FREE,
    "punctuation_rate": FREE,
    "obfuscation_rate": FREE,
}
_TIER_FEATURES = ("weight_density", "telling_words", "telling_density", "top_weight")
FEATURES = {
    **_STYLE_FEATURES,
    "aimed_density": RISING,
    **{
        f"{name}_{threshold:g}": RISING
        for threshold in _CONFIDENCE_THRESHOLDS
        for name in _TIER_FEATURES
    },
}


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, each with its log-odds weight and log-likelihood ratio."""

    terms: pa.Array
    weight: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    insults: Sequence[str]
    lexicon: Lexicon
    forest: TreeEnsemble
    calibration: IsotonicCalibrator


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_terms: int | None = None,
    insults: Sequence[str] = INSULTS,
    boosting: BoostingParams = BoostingParams(),
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on at most ``max_rows`` documents, joined on ``doc_id``.

    A lexicon overfits the documents it was mined from. To avoid leakage, the trees are trained on
    features from out-of-fold lexicons, the calibrator is fitted on out-of-fold predictions, and
    near-duplicates are removed. A lexicon includes every significant term in its documents unless
    ``max_terms`` truncates it, which emits a warning.

    See :func:`~watchledger.llm.corpus.sample_labelled_docs` for the handling of nulls and duplicate
    rows. If there are no labels, every text scores 0.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = materialize_with_cleanup(
            spark,
            lambda: _assign_folds(
                sample_labelled_docs(docs, labels, "toxic", max_rows)
            ),
        )
        *fold_lexicons, lexicon = _mine_lexicons(sample, max_terms)
        featurize = partial(_featurize_sample, insults=insults, lexicons=fold_lexicons)
        featurized = map_text_batches(
            sample, featurize, "doc_id long, fold int, label int, x array<double>"
        )
        table = featurized.toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["x"]).to_numpy().reshape(-1, len(FEATURES))
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()

    fit = partial(fit_forest, directions=list(FEATURES.values()), boosting=boosting)
    oof_log_odds = np.zeros(len(targets))
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        oof_log_odds[held_out] = fit(features[~held_out], targets[~held_out]).log_odds(
            features[held_out]
        )
    return ToxicityModel(
        insults,
        lexicon,
        fit(features, targets),
        IsotonicCalibrator.fit(oof_log_odds, targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a row's full ``text`` is toxic, and ``predicted``.

    ``predicted`` is 1 when the score is at least 0.5. Null text is scored as empty text, rows are
    scored independently, and existing columns with either output name are replaced.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        features = _extract_features(texts, model.insults, model.lexicon)
        scores = model.calibration(model.forest.log_odds(features))
        return make_struct_array(
            score=scores, predicted=(scores >= 0.5).astype(np.int32)
        )

    return expand_struct(
        docs, apply_text_udf(score_batch, "score double, predicted int", "text")
    )


def _normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each word's deobfuscated lower-case letters, and whether it was obfuscated.

    Leetspeak characters next to a letter are converted to letters, and a run of three or more of
    the same letter is collapsed to one. An asterisk between letters also counts as obfuscation.
    """
    chars = VocabularyCodePoints.of(pc.utf8_lower(vocabulary))
    points = chars.points.copy()
    is_letter = np.strings.isalpha(chars.characters)
    is_run_start = run_start_mask(points)
    run_ids = np.cumsum(is_run_start)
    in_long_run = np.bincount(run_ids)[run_ids] >= 3
    after_letter = np.roll(is_letter, 1)
    before_letter = np.roll(is_letter, -1)
    is_leet = (
        chars.among("".join(LEETSPEAK_MAP))
        & (after_letter | before_letter)
        & ~in_long_run
    )
    points[is_leet] = [ord(LEETSPEAK_MAP[chr(point)]) for point in points[is_leet]]
    is_repeat = is_letter & in_long_run & ~is_run_start
    is_censored = chars.among("*") & after_letter & before_letter

    keep_mask = (is_letter | is_leet | (points == SPACE)) & ~is_repeat
    joined = pa.array([points[keep_mask].tobytes().decode("utf-32-le")])
    is_obfuscated = chars.count(is_leet | is_repeat | is_censored) > 0
    return pc.split_pattern(joined, " ").flatten()[1:], is_obfuscated


def _extract_terms(normalized_words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words suffixed with ".", then their stems of each length (null if too short)."""
    yield pc.binary_join_element_wise(normalized_words, "", ".")
    lengths = pc.utf8_length(normalized_words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized_words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _extract_features(
    texts: pa.Array, insults: Sequence[str], lexicon: Lexicon
) -> np.ndarray:
    words = EncodedWords.of(texts)
    unique_words = words.unique()
    n_words = words.count()
    chars = VocabularyCodePoints.of(words.vocabulary)
    normalized_words, is_obfuscated = _normalize_words(words.vocabulary)

    def match_words(word_list: Sequence[str]) -> np.ndarray:
        return pc.is_in(normalized_words, pa.array(word_list, pa.string())).to_numpy(
            zero_copy_only=False
        )

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return words.total(chars.count(mask))

    is_insult = match_words(insults)
    is_second_person = match_words(SECOND_PERSON)
    n_letters = count_chars(np.strings.isalpha(chars.characters))
    columns = {
        "n_words": n_words,
        "insults": unique_words.total(is_insult),
        "insult_density": safe_ratio(words.total(is_insult), n_words),
        "second_person_density": safe_ratio(words.total(is_second_person), n_words),
        "capital_rate": safe_ratio(
            count_chars(np.strings.isupper(chars.characters)), n_letters
        ),
        "exclamation_rate": safe_ratio(count_chars(chars.among("!?")), n_words),
        "punctuation_rate": safe_ratio(count_chars(chars.among(".,;:*#%&@$")), n_words),
        "obfuscation_rate": safe_ratio(words.total(is_obfuscated), n_words),
    }

    matches = (
        pc.index_in(terms, lexicon.terms) for terms in _extract_terms(normalized_words)
    )
    lexicon_indices = np.stack(
        [indices.fill_null(len(lexicon.terms)).to_numpy() for indices in matches]
    )
    for threshold in _CONFIDENCE_THRESHOLDS:
        weight = np.append(lexicon.weight * (lexicon.evidence >= threshold), 0)[
            lexicon_indices
        ].max(axis=0)
        is_strong = weight >= _STRONG_TERM_WEIGHT
        top_weight = np.zeros(len(texts))
        np.maximum.at(top_weight, unique_words.text, weight[unique_words.code])
        columns |= {
            f"weight_density_{threshold:g}": safe_ratio(
                unique_words.total(weight), unique_words.count()
            ),
            f"telling_words_{threshold:g}": unique_words.total(is_strong),
            f"telling_density_{threshold:g}": safe_ratio(
                words.total(is_strong), n_words
            ),
            f"top_weight_{threshold:g}": top_weight,
        }
    is_targeted = (is_insult | is_strong)[words.code] & _is_within_context(
        words, is_second_person[words.code]
    )
    columns["aimed_density"] = safe_ratio(words.count(is_targeted), n_words)
    return np.column_stack([columns[name] for name in FEATURES])


def _is_within_context(words: EncodedWords, is_anchor: np.ndarray) -> np.ndarray:
    """Return whether each word is within ``_CONTEXT_WINDOW`` words of an anchor in the same text."""
    anchors = np.flatnonzero(is_anchor)[:, None]
    windows = np.clip(
        anchors + np.arange(-_CONTEXT_WINDOW, _CONTEXT_WINDOW + 1),
        0,
        len(is_anchor) - 1,
    )
    in_context = np.zeros(len(is_anchor), bool)
    in_context[windows[words.text[windows] == words.text[anchors]]] = True
    return in_context


def _assign_folds(sample: DataFrame) -> DataFrame:
    """Keep one document per label and near-duplicate group, and assign each group to a fold.

    Documents are grouped by their minimum shingle hash (MinHash), which near-duplicates usually
    share.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, 5)
        min_hashes = np.zeros(len(texts), np.uint64)
        has_shingles = np.diff(shingles.bounds) > 0
        starts = shingles.bounds[:-1][has_shingles]
        min_hashes[has_shingles] = np.minimum.reduceat(mix64(shingles.hashes), starts)
        return pa.array(min_hashes.view(np.int64), mask=~has_shingles)

    hashed_docs = sample.withColumn(
        "family", apply_text_udf(compute_minhash, "long", "text")
    ).selectExpr(
        "bigint(doc_id)", "label", "text", "coalesce(family, xxhash64(text)) as family"
    )
    return (
        first_per_key(hashed_docs, ["family", "label"], ["doc_id"]).selectExpr(
            "doc_id", "label", "text", f"int(pmod(family, {_NUM_FOLDS})) as fold"
        )
        # A small sample's files would otherwise be coalesced, leaving later stages a single task.
        .repartition(get_shuffle_partitions(sample.sparkSession), "doc_id")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label. The empty term holds the totals."""
    for batch in batches:
        words = EncodedWords.of(batch["text"]).unique()
        group_ids = batch["label"].to_numpy() * _NUM_FOLDS + batch["fold"].to_numpy()
        for terms in _extract_terms(_normalize_words(words.vocabulary)[0]):
            encoded = terms.dictionary_encode(null_encoding="encode")
            codes = encoded.indices.to_numpy().astype(np.int64)[words.code]
            doc_terms = EncodedWords(
                words.text, codes, encoded.dictionary, words.n_texts
            ).unique()
            n_terms = len(encoded.dictionary)
            counts = np.bincount(
                group_ids[doc_terms.text] * n_terms + doc_terms.code,
                minlength=2 * _NUM_FOLDS * n_terms,
            )
            counts = counts.reshape(2 * _NUM_FOLDS, n_terms) * np.asarray(
                encoded.dictionary.is_valid()
            )
            count_columns = [np.append(row, row.sum()) for row in counts]
            term_column = pa.concat_arrays([encoded.dictionary, pa.array([""])])
            yield pa.record_batch(
                [term_column, *count_columns], ["term", *_count_column_names()]
            ).drop_null()


def _count_column_names(
    labels: Sequence[str] = ("clean", "toxic"), held_out_fold: int = -1
) -> list[str]:
    return [
        f"{label}_{fold}"
        for label in labels
        for fold in range(_NUM_FOLDS)
        if fold != held_out_fold
    ]


def _mine_lexicons(sample: DataFrame, max_terms: int | None) -> list[Lexicon]:
    """Mine one lexicon per held-out fold, then one from all folds, by Dunning's log-likelihood ratio."""
    count_cols = _count_column_names()
    counts = materialize_with_cleanup(
        sample.sparkSession,
        lambda: map_text_batches(
            sample, _count_terms, "term string, " + " long, ".join(count_cols) + " long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(f"{' + '.join(_count_column_names(['toxic']))} > 1"),
    )
    totals = counts.filter("term = ''").first() or dict.fromkeys(count_cols, 0)

    def mine_terms(held_out_fold: int) -> DataFrame:
        toxic_cols = _count_column_names(["toxic"], held_out_fold)
        clean_cols = _count_column_names(["clean"], held_out_fold)
        class_totals = [
            sum(totals[name] for name in cols) + 1 for cols in (toxic_cols, clean_cols)
        ]
        base_rate = class_totals[0] / sum(class_totals)
        n_toxic = expr(" + ".join(toxic_cols))
        n_clean = expr(" + ".join(clean_cols))
        llr = sum(
            when(
                observed > 0, observed * log(observed / ((n_toxic + n_clean) * rate))
            ).otherwise(0)
            for observed, rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
        )
        weight = log((n_toxic / base_rate + 1) / (n_clean / (1 - base_rate) + 1))
        terms = counts.select("term", weight.alias("weight"), llr.alias("evidence"))
        terms = terms.filter(f"weight > 0 and evidence >= {_CONFIDENCE_THRESHOLDS[0]}")
        if max_terms is not None:
            terms = terms.orderBy(desc("evidence"), "term").limit(max_terms + 1)
        return terms.withColumn("without", lit(held_out_fold))

    table = reduce(DataFrame.union, map(mine_terms, range(_NUM_FOLDS + 1))).toArrow()
    table = table.sort_by([("evidence", "descending"), ("term", "ascending")])
    fold_tables = [
        table.filter(pc.field("without") == fold) for fold in range(_NUM_FOLDS + 1)
    ]
    truncated_tables = [fold_table[:max_terms] for fold_table in fold_tables]
    if sum(map(len, truncated_tables)) < len(table):
        warnings.warn(
            f"the lexicon is cut to its {max_terms} most telling terms", stacklevel=3
        )
    return [
        Lexicon(
            t["term"].combine_chunks(), t["weight"].to_numpy(), t["evidence"].to_numpy()
        )
        for t in truncated_tables
    ]


def _featurize_sample(
    batches: Iterator[pa.RecordBatch], insults: Sequence[str], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            features = pa.array(
                list(_extract_features(fold_batch["text"], insults, lexicon)),
                pa.list_(pa.float64()),
            )
            yield fold_batch.select(["doc_id", "fold", "label"]).append_column(
                "x", features
            )
