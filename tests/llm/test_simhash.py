"""Test SimHash fingerprints and connected components against brute-force reference implementations."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_same_rows, values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    table,
    random_words,
)
from watchledger.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def near_duplicate_components(fingerprints, max_distance):
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    return reference_components(fingerprints, edges)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(4, 16_384), (4, 12), (3, 2), (6, 50)]
)
def test_components_match_all_pairs_comparison(spark, distance, cell_size):
    rng, config, fingerprints = (
        Random(cell_size),
        SimHashConfig(4, distance, cell_size),
        {0, 2**63, 2**64 - 1},
    )
    bits_outside_segment = [
        bit for bit in range(64) if not config.segments[0] >> bit & 1
    ]
    for bit_positions, cluster_size in [(range(64), 2)] * 300 + [
        ([0, *bits_outside_segment], 200),
        (range(64), 60),
    ]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(bit_positions, rng.randint(distance // 2, distance))
            for _ in range(cluster_size)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = [value - 2**63 for value in fingerprints]
    edges = link_fingerprints(
        table(spark, zip(fingerprints), "fingerprint long"), config
    )
    expected = near_duplicate_components(fingerprints, distance)
    assert reference_components(fingerprints, values(edges, "a", "b")) == expected
    assert (
        50
        < sum(len(component) > 1 for component in expected.values())
        < len(fingerprints) - 50
    )


def test_deduplication_matches_reference_including_edge_cases(spark):
    rng = Random(1)
    texts = ["ÉA b", "éa B", "Éa  b", "a b c d", "a b c d e"]
    for _ in range(6):
        words = random_words(rng, 300)
        for _ in range(10):
            words[rng.randrange(300)] = random_words(rng, 1)[0].upper()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [*enumerate(texts + texts[:3]), *EDGE_CASE_ROWS]
    rows = [
        (doc_id, text[:20_000] if text is VERY_LONG_TEXT else text)
        for doc_id, text in rows
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = near_duplicate_components(set(fingerprints), 4)
    id_fp_pairs = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    component_ids = [
        min((n for n, other in id_fp_pairs if other in components[fp]), default=None)
        for fp in fingerprints
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        group_near_duplicates(docs).drop("is_duplicate"),
        [
            {
                "doc_id": doc_id,
                "fingerprint": f"{fp:016x}",
                "component_id": component_id,
            }
            for (doc_id, _), fp, component_id in zip(rows, fingerprints, component_ids)
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    expected = {
        frozenset(components[fp]): component_id
        for fp, component_id in zip(fingerprints, component_ids)
    }
    assert_same_rows(
        deduped_df.select("doc_id"),
        [{"doc_id": component_id} for component_id in expected.values()],
    )
    assert (
        deduped_df.columns == docs.columns
        and len(expected) < len(set(fingerprints)) - 10
    )


def test_handles_very_long_duplicates_and_empty_input(spark):
    docs = documents(spark, [(2, VERY_LONG_TEXT), (1, VERY_LONG_TEXT.upper())])
    assert values(group_near_duplicates(docs), "doc_id", "is_duplicate") == [
        (1, False),
        (2, True),
    ]
    assert group_near_duplicates(documents(spark, [])).isEmpty()
