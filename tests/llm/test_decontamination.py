"""Test the seed-based contamination search against a brute-force comparison of all window pairs."""

import re
from itertools import combinations
from random import Random

import pytest

from tests.helpers import UNSCALABLE_PLAN_PATTERN, explain_plan, values
from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text, table, random_words
from watchledger.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_overlaps(text, items):
    tokens = re.findall(r"[^\W_]+", text.lower())
    match_starts = set()
    matched_ids = set()
    for item_id, item in items:
        item_tokens = re.findall(r"[^\W_]+", item.lower())
        window_size = min(13, len(item_tokens))
        for start in range(len(tokens) - window_size + 1):
            for offset in range(len(item_tokens) - window_size + 1):
                pairs = zip(tokens[start : start + window_size], item_tokens[offset:])
                if sum(a != b for a, b in pairs) <= (2 if window_size == 13 else 0):
                    match_starts.add(start)
                    matched_ids.add(item_id)
    return bool(match_starts), len(match_starts), sorted(matched_ids)


@pytest.mark.parametrize("max_broadcast_seeds", [500_000, 3])
def test_overlaps_match_brute_force(spark, written_plans, max_broadcast_seeds):
    rng = Random(1)
    items = [random_words(rng, size) for size in (13, 30, 20, 9, 7, 6)]
    texts = []
    for mismatch_positions in [*combinations(range(13), 2), (0, 5, 12), (3, 4, 5)]:
        texts.append(
            [
                "other" if i in mismatch_positions else word
                for i, word in enumerate(items[0])
            ]
        )
    for _ in range(80):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, 3]) : rng.choice([12, 14, 99, 99])]
        excerpt = [word if rng.random() < 0.9 else "other" for word in excerpt]
        texts.append(
            random_words(rng, rng.choice([0, 1, 20]))
            + excerpt
            + random_words(rng, rng.choice([0, 9]))
        )
    texts += [
        random_words(rng, prefix_len) + items[0] for prefix_len in (1012, 1018, 1024)
    ]
    texts = [",\n".join(text).title() for text in texts]
    items = list(enumerate(map(" ".join, items)))

    docs = documents(spark, enumerate(texts))
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        docs, benchmark_df, OverlapRule(), max_broadcast_seeds
    )
    expected = [(n, *brute_force_overlaps(text, items)) for n, text in enumerate(texts)]
    assert (
        values(result_df, "doc_id", "contaminated", "n_overlaps", "item_ids")
        == expected
    )
    assert 100 < sum(row[1] for row in expected) < len(texts) - 10
    plans = "".join([*written_plans, explain_plan(result_df)])
    assert not re.search(
        "Python|Pandas|InArrow", plans
    ) and not UNSCALABLE_PLAN_PATTERN.search(plans)


@pytest.mark.parametrize("max_broadcast_seeds", [500_000, 3])
def test_reports_all_items_sharing_a_passage(spark, max_broadcast_seeds):
    rng = Random(4)
    passage = random_words(rng, 50)
    duplicate_text = random_text(rng, 20)
    null_id_text = random_text(rng, 13)
    items = [
        (n, " ".join(random_words(rng, 10) + passage + random_words(rng, 10)))
        for n in (1, 2, 3)
    ]
    items += [(4, duplicate_text), (5, duplicate_text)]
    excerpt = " ".join(passage[15:32])
    texts = [excerpt, duplicate_text, f"{excerpt} {duplicate_text}"]
    docs = documents(spark, enumerate([*texts, null_id_text]))
    benchmark_df = table(spark, [*items, (None, null_id_text)], BENCHMARK_SCHEMA)
    result_df = find_contamination(
        docs, benchmark_df, OverlapRule(), max_broadcast_seeds
    )
    expected = [
        (n, *brute_force_overlaps(text, items)) for n, text in enumerate(texts)
    ] + [(3, True, 1, [])]
    assert (
        values(result_df, "doc_id", "contaminated", "n_overlaps", "item_ids")
        == expected
    )
    assert expected[2][3] == [1, 2, 3, 4, 5]


def test_items_shorter_than_all_masks_use_exact_match(spark):
    docs = documents(spark, enumerate(["Yes.", "so it is, yes", "so is it", "it is"]))
    benchmark_df = table(spark, [(1, "yes"), (2, "So it is!")], BENCHMARK_SCHEMA)
    for rule, expected in (
        (OverlapRule(), [[1], [1, 2]]),
        (OverlapRule(min_tokens=2), [[], [2]]),
    ):
        actual = values(
            find_contamination(docs, benchmark_df, rule), "doc_id", "item_ids"
        )
        assert actual == list(enumerate([*expected, [], []]))


def test_handles_edge_case_rows(spark):
    leaked_text = random_text(Random(2), 15)
    benchmark_df = table(
        spark,
        [
            (8, leaked_text),
            (8, leaked_text),
            (7, leaked_text),
            (None, leaked_text),
            (1, None),
            (2, ""),
        ],
        BENCHMARK_SCHEMA,
    )
    contaminated_rows = [(9009, leaked_text), (None, leaked_text), (None, leaked_text)]
    docs = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    actual = values(
        find_contamination(docs, benchmark_df), "contaminated", "doc_id", "item_ids"
    )
    assert actual[len(EDGE_CASE_ROWS) :] == [
        (True, doc_id, [7, 8]) for doc_id, _ in contaminated_rows
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert values(clean_df, *docs.columns) == values(
        documents(spark, EDGE_CASE_ROWS), *docs.columns
    )


def test_handles_empty_tables(spark):
    text = random_text(Random(3), 20)
    assert find_contamination(
        documents(spark, []), table(spark, [(1, text)], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, text)]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("111111",))
