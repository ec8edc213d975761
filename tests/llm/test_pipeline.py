"""Test the pipeline stages on a synthetic corpus with one injected case per stage."""

from random import Random

import pytest

import corpus_pipeline
from tests.helpers import to_records, values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_skewed_near_duplicates,
    random_text,
    table,
)
from watchledger.llm.pieces import PieceModel
from watchledger.scratch import materialize

EXTRA_COLUMNS_SCHEMA = "lang string, n_chars long"


def write_corpus(spark, path, rows, benchmark_rows):
    documents(spark, rows, EXTRA_COLUMNS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_handles_its_injected_case(spark, tmp_path):
    rng = Random(1)
    clean_rows = [
        (n, random_text(rng, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 5)
    ]
    unique_text = random_text(rng, 300)
    benchmark_text = random_text(rng, 20)
    injected_rows = [
        (20, "404 ... ---", "aa"),
        (21, clean_rows[0][1].upper(), "aa"),
        (22, f"{unique_text} {' '.join(clean_rows[2][1].split()[:60])}", "aa"),
        (23, f"{random_text(rng, 90)} {benchmark_text}", "aa"),
    ]
    rows = [(*row, -1) for row in clean_rows + injected_rows] + [
        (*row, None, None) for row in EDGE_CASE_ROWS
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), remaining_ids in zip(
        filters, ([21, 22, 23], [22, 23], [22, 23], [22]), strict=True
    ):
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert values(filtered_df.filter("doc_id < 100"), "doc_id") == [
            *range(10),
            *remaining_ids,
        ]
        docs = filtered_df
    expected_texts = {n: text for n, text, _ in clean_rows} | {22: unique_text}
    assert values(docs.filter("doc_id < 100"), "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]
    encoded = to_records(tokenize(spark, docs, corpus_dir))
    processor = PieceModel.load().processor
    assert len(encoded) == docs.count()
    for row in (row for row in encoded if row["doc_id"] in expected_texts):
        assert (
            processor.decode(row["ids"]) == expected_texts[row["doc_id"]]
            and row["lossless"]
        )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name):
    corpus_dir = write_corpus(
        spark, tmp_path, [(*row, None, None) for row in EDGE_CASE_ROWS], []
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").selectExpr(
        "*", "'extra' as decoded"
    )
    actual = to_records(dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir))
    # The four null or blank texts are near duplicates of each other, as are the two identical rows.
    assert len(actual) == len(EDGE_CASE_ROWS) - 4 * (name == "simhash_near_dedup")
    assert {(row["decoded"], row["row"], row["a.b c"]) for row in actual} == {
        ("extra",) * 3
    }


def test_removes_near_duplicate_with_source_in_middle_of_skewed_group(spark, tmp_path):
    texts, duplicate_ids = make_skewed_near_duplicates()
    docs = documents(
        spark, [(*row, "aa", -1) for row in enumerate(texts)], EXTRA_COLUMNS_SCHEMA
    )
    deduped_df = corpus_pipeline.remove_repeated_passages(spark, docs, str(tmp_path))
    assert values(deduped_df, "doc_id") == [
        n for n in range(len(texts)) if n not in duplicate_ids
    ]


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
