"""Test the term matrix against reference word counts, and the audit against every filter order."""

import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, to_records, values
from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text, table
from watchledger.llm.filter_audit import audit_filters, flag_documents
from watchledger.llm.queries import filter_interactions
from watchledger.llm.term_matrix import TermMatrix

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_failed_filters(docs):
    min_id_by_text = {}
    for doc_id, text in sorted(
        (doc[0], doc[1] or "") for doc in docs if doc[0] is not None
    ):
        min_id_by_text.setdefault(text, doc_id)
    for doc_id, text, _ in docs:
        text, words = text or "", split_words(text)
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(set(text) & set("#$%&*|")),
            min_id_by_text.get(text, doc_id) != doc_id,
        )
        yield {name for name, failed in zip("ABCDE", failure_flags) if failed}


def reference_audit(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[col_idx] == 1} - {None} for col_idx in (1, 2)
    )
    docs_by_part = defaultdict(list)
    rows = []
    shapley = Counter()
    for (doc_id, _, source), failed in zip(docs, reference_failed_filters(docs)):
        docs_by_part[source or ""].append((doc_id, failed))
    for part, part_docs in docs_by_part.items():
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                shapley[part, name] += len(removed)
                row = {"part": part, "filter_order": "".join(order), "step": step}
                row |= {"kept": len(remaining), "removed": len(removed)}
                row["redundant"] = sum(name in failed for _, failed in part_docs) - len(
                    removed
                )
                row["unique_fails"] = sum(failed == {name} for _, failed in part_docs)
                row["good_lost"] = sum(doc_id in good_ids for doc_id in removed)
                row["toxic_lost"] = sum(doc_id in toxic_ids for doc_id in removed)
                rows.append((row, name))
    return [
        row | {"shapley": shapley[row["part"], name], "filter": name}
        for row, name in rows
    ]


def test_term_matrix_matches_word_counts_with_shared_dictionary(spark):
    rng = Random(1)
    rows = [
        (n, random_text(rng, rng.randrange(80)) + " Kalo kalo mi") for n in range(60)
    ] + EDGE_CASE_ROWS
    matrix = TermMatrix.of(documents(spark, rows), shard_bytes=2000)
    entries = values(matrix.dictionary, "term_id", "term")
    terms = dict(entries)
    shards = to_records(matrix.shards)
    assert sorted(terms.values()) == sorted(
        {word for _, text in rows for word in split_words(text)}
    )
    assert len(terms) == len(entries) and len(shards) > 5

    actual = Counter()
    for shard in shards:
        for row, (start, end) in zip(
            shard["rows"], pairwise(shard["indptr"]), strict=True
        ):
            term_ids = shard["indices"][start:end]
            assert term_ids == sorted(set(term_ids)) and row["a.b c"] == "extra"
            actual[
                row["doc_id"],
                frozenset(zip(map(terms.get, term_ids), shard["counts"][start:])),
            ] += 1
    assert actual == Counter(
        (n, frozenset(Counter(split_words(text)).items())) for n, text in rows
    )


@pytest.mark.parametrize("task_rows", [250_000, 5])
def test_audit_handles_edge_cases_and_threshold_boundaries(
    spark, rows_per_task, task_rows
):
    distinct_words = [f"w{n}" for n in range(200)]
    texts = [
        *(" ".join(distinct_words[:size]) for size in (199, 200)),
        *(
            "\n".join(distinct_words[:size] + ["w0"] * (200 - size))
            for size in (99, 100)
        ),
        *(
            "A" * n_uppercase + "\U0001f600" * (100 - n_uppercase)
            for n_uppercase in (2, 3)
        ),
        *(" ".join([*distinct_words, symbol]) for symbol in "#$%&*|\\^-"),
        *[" ".join(distinct_words)] * 30,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[1])]
    docs = [(*row, [None, "", "web"][i % 3]) for i, row in enumerate(rows)]
    labels = [
        (0, 1, 0),
        (0, 0, 1),
        (2, 1, None),
        (5, None, 1),
        (9008, 1, 1),
        (None, 1, 1),
    ]
    rows_per_task(task_rows)
    flagged_df = flag_documents(
        documents(spark, docs, "source string").selectExpr("*", "1 as A")
    )
    audit_df = audit_filters(flagged_df, table(spark, labels, LABELS_SCHEMA))
    assert_same_rows(audit_df, reference_audit(docs, labels))


def test_audit_handles_empty_input_and_null_text(spark):
    for docs in ([], [(1, None, "web")]):
        flagged_df = flag_documents(documents(spark, docs, "source string"))
        assert_same_rows(
            audit_filters(flagged_df, table(spark, [], LABELS_SCHEMA)),
            reference_audit(docs, []),
        )


def test_audit_supports_custom_filters(spark):
    flags = [(1, "en", True, True), (2, "en", None, True), (3, "en", False, False)]
    flagged_df = table(spark, flags, "doc_id long, lang string, x boolean, y boolean")
    audit_df = audit_filters(
        flagged_df, table(spark, [], LABELS_SCHEMA), "xy", part="lang"
    )
    assert values(audit_df, "filter_order", "filter", "removed", "shapley") == [
        ("xy", "x", 1, 1),
        ("xy", "y", 1, 3),
        ("yx", "x", 0, 1),
        ("yx", "y", 2, 3),
    ]
    with pytest.raises(ValueError):
        audit_filters(flagged_df, flagged_df, "xX")


def test_audit_matches_reference_on_typical_dataset(spark, typical):
    def read_rows(name, *columns):
        arrow_table = pq.read_table(f"{typical}/{name}.parquet", columns=list(columns))
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    docs = read_rows("documents", "doc_id", "text", "source")
    expected = reference_audit(docs, read_rows("labels", "doc_id", "quality", "toxic"))
    assert_same_rows(filter_interactions(spark, typical), expected)
