"""Training corpus pipeline: ordered stages that turn raw documents into token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the table directory. All but the last preserve the columns of ``docs``. See the
operator docstrings for null, empty text and duplicate row handling; extra columns pass through.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct

from watchledger.llm.decontamination import drop_contaminated
from watchledger.llm.language import fit_language_model, filter_by_language_score
from watchledger.llm.passages import cut_repeated_passages
from watchledger.llm.pieces import PieceModel, encode_documents, find_frequent_chunks
from watchledger.llm.queries import read_table
from watchledger.llm.simhash import SimHashConfig, drop_near_duplicates
from watchledger.scratch import materialize_with_cleanup


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one of the corpus languages."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id per near-duplicate cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop empty results and recompute ``n_chars``."""
    deduped_df = cut_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips).

    Input columns with those three names are overwritten; all other columns pass through.
    """
    model = PieceModel.load()
    packed_df = docs.select(struct("*").alias("row"), "text")
    encoded_df = encode_documents(
        packed_df, model, find_frequent_chunks(docs, model), decode=True
    )
    replaced_cols = ("text", "ids", "n_tokens", "lossless")
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in replaced_cols
    )
    lossless = expr("decoded = coalesce(text, '') as lossless")
    return encoded_df.select(*passthrough_cols, "ids", "n_tokens", lossless)


STAGES = [
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
