"""Document keys that handle null and duplicate ids, and bounded sampling of training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    nullif,
    pmod,
    struct,
    xxhash64,
)

from watchledger.llm.batches import sanitize_text
from watchledger.scratch import materialize

DOC_KEY = ["doc", "twin"]

_NULL_ID_SENTINEL = 2**63 - 1
_SAMPLE_HASH_RANGE = 2**40


@dataclass(frozen=True)
class Corpus:
    """Documents with a composite key for joining per-text results back to the input rows.

    ``doc`` is the ``doc_id``, with null replaced by the maximum long so that it sorts last.
    ``twin`` is 0 for a unique id and a hash of the text for a duplicate id. Rows with the same id
    and text therefore share a key and count as one document.

    Attributes:
        rows: The key columns and ``row``, the input row nested in a struct to avoid column name
            collisions.
        documents: ``rows`` deduplicated by key.
    """

    rows: DataFrame
    documents: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
        rows = docs.select(
            doc_id.alias("doc"), expr("0L as twin"), struct("*").alias("row")
        )
        duplicate_ids = rows.groupBy("doc").count().filter("count > 1").select("doc")
        if duplicate_ids.isEmpty():
            return cls(rows, rows)
        duplicate_ids = materialize(duplicate_ids)
        unique_rows = rows.join(duplicate_ids, "doc", "left_anti")
        duplicate_rows = rows.join(duplicate_ids, "doc", "left_semi").withColumn(
            "twin", xxhash64("row.text")
        )
        deduplicated = duplicate_rows.groupBy(DOC_KEY).agg(
            expr("min_by(row, xxhash64(to_json(row))) as row")
        )
        return cls(unique_rows.union(duplicate_rows), unique_rows.union(deduplicated))

    @property
    def texts(self) -> DataFrame:
        """The key columns and sanitized, non-null ``text`` of each document."""
        return self.documents.select(*DOC_KEY, sanitize_text("row.text").alias("text"))


def restore_doc_id(key_column: str) -> Column:
    """Convert a ``doc`` key column back to ``doc_id``, mapping the sentinel to null."""
    return nullif(col(key_column), lit(_NULL_ID_SENTINEL))


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for null ids."""
    return coalesce(crc32(col(id_column).cast("string")) % n_folds == fold, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``doc_id``, ``text`` and 0/1 ``label``.

    The ids with the lowest hashes are selected, so the sample depends only on the data. Null ids
    and labels are dropped. Conflicting labels for an id resolve to 1, and an id with several texts
    uses the one that sorts first.
    """
    doc_labels = labels.select(
        "doc_id", (col(label_column).cast("int") != 0).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    # Pre-filter by hash so that the top-k does not collect ``max_rows`` rows from every partition.
    fraction = min(1.0, (2 * max_rows + 100) / max(doc_labels.count(), 1))
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE))
    sampled = (
        doc_labels.filter(id_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
    )
