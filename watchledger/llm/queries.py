"""Queries that run each operator with default settings on a directory of ``NAME.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, when

from watchledger.llm.alignment import Aligner, align_tokens, score_links
from watchledger.llm.byte_pairs import BytePairModel, encode_byte_pairs
from watchledger.llm.corpus import in_fold
from watchledger.llm.decontamination import find_contamination
from watchledger.llm.filter_audit import audit_filters, flag_documents
from watchledger.llm.language import fit_language_model, identify_languages
from watchledger.llm.pieces import PieceModel, encode_documents, find_frequent_chunks
from watchledger.llm.quality import fit_quality, score_quality
from watchledger.llm.shards import ShardLayout, write_shards
from watchledger.llm.simhash import SimHashConfig, group_near_duplicates
from watchledger.llm.templates import infer_templates, extract_main_text
from watchledger.llm.toxicity import fit_toxicity, score_toxicity
from watchledger.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from watchledger.scratch import make_unique_path


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, location, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = fit_language_model(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Compute each document's quality statistics and whether it passes the quality filter."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, location, "labels"))
    return score_quality(docs, model).drop("text")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Find the benchmark items that overlap each document."""
    docs = read_table(spark, location, "documents")
    return find_contamination(docs, read_table(spark, location, "benchmark"))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_table(spark, location, "pages")
    return extract_main_text(pages, infer_templates(pages))


def training_shards(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all documents' token ids as shuffled shards and return the sequence index.

    ``output`` defaults to a new directory under the cluster's shared directory.
    """
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    model = PieceModel.load()
    layout = ShardLayout(pad_id=model.processor.eos_id())
    tokens = encode_documents(docs, model, packed_as=layout.id_type)
    return write_shards(tokens, output or make_unique_path(spark, "shards"), layout)


def piece_digests(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the ids and decoded text."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    model = PieceModel.load()
    frequent_chunks = find_frequent_chunks(docs, model)
    return encode_documents(
        docs, model, frequent_chunks, packed_as="<u4", decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    held_out = in_fold(0, 5).alias("held_out")
    docs = read_table(spark, location, "documents").select("doc_id", held_out, "text")
    model = fit_toxicity(docs, read_table(spark, location, "labels").filter(~held_out))
    return score_toxicity(docs, model).drop("text")


def simhash_components(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    docs = read_table(spark, location, "documents")
    return group_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def byte_pair_digests(spark: SparkSession, location: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, returning digests of the ids and decoded text."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return encode_byte_pairs(docs, BytePairModel.load(), decode=True).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """Count what the five filters remove per source, for every ordering of the filters."""
    flagged_df = flag_documents(read_table(spark, location, "documents"))
    return audit_filters(flagged_df, read_table(spark, location, "labels"))


def tokenizer_alignment(spark: SparkSession, location: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score the alignment links."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    aligned_df = align_tokens(
        docs, Aligner(ByteLevelVocabulary.load(), SentencePieceVocabulary.load())
    )
    hashed_df = aligned_df.withColumn(
        "groups_sha256", when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    )
    return score_links(hashed_df.drop("text", "groups")).select(
        col("doc_id").cast("long"),
        *("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"),
    )
