"""Tests for schemaless JSON: named list ingestion and field profiling. All pages are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, page, values, write_tables
from watchledger.jobs.lists import ingest_list
from watchledger.reconcile.lists import with_common_fields
from watchledger.reports.page_fields import profile_page_fields
from watchledger.sources.lists import land_list_pages
from watchledger.sources.store import Store

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}


def flatten_fields(entry, prefix=""):
    for name, value in entry.items():
        yield prefix + name, JSON_TYPES.get(type(value), "null")
        if isinstance(value, dict):
            yield from flatten_fields(value, f"{prefix}{name}.")


def reference_profile(location):
    pages = pq.read_table(f"{location}/history_pages.parquet").to_pylist()
    fetch_times_by_field = defaultdict(list)
    entry_counts = Counter()
    for row in {
        row["response_id"]: row for row in pages if row["http_status"] == 200
    }.values():
        try:
            elements = json.loads(
                row["body"] or "", parse_int=float, parse_constant=int
            )
        except ValueError:
            continue
        for entry in elements if isinstance(elements, list) else ():
            if isinstance(entry, dict):
                entry_counts[row["kind"]] += 1
                for field in set(flatten_fields(entry)):
                    fetch_times_by_field[row["kind"], *field].append(row["fetched_at"])
    return [
        dict(zip(("kind", "field_path", "json_type"), key))
        | {
            "entries": len(fetch_times),
            "entry_share": len(fetch_times) / entry_counts[key[0]],
        }
        | {"first_fetched_at": min(fetch_times), "last_fetched_at": max(fetch_times)}
        for key, fetch_times in fetch_times_by_field.items()
    ]


def test_field_profile_matches_reference(spark, location):
    assert_same_rows(profile_page_fields(spark, location), reference_profile(location))


def test_field_profile_handles_edge_case_and_malformed_json(spark, tmp_path):
    leaf_json = '{"n":null,"big":1e999,"s":"7","":{"":[]},"f":-0.10,"t":true,"o":{}}'
    bodies = [
        '[{"a":1,"a":"last","A":{"b":1,"b":{}}," a":[{"inside":1}]},7,null,[{"b":1}],{},"{}"]',
        '[{"a.b":1,"a":{"b":2},"\\u00e9":null,"\\ud83c\\udfac":false,"\\uffff":0}]',
        f'[{{"long":{"9" * 3000},"text":"{"9" * 3000}","{"1" * 50}":{"9" * 39}.5}}]',
        f"[{leaf_json}]",
        "[" + '{"d":' * 10 + leaf_json + "}" * 10 + "]",
        *(
            '[{"x":1}] y',
            '[{"x":1}],[]',
            '[{"x":1}]]',
            '{"x":1}',
            '[{"x":NaN}]',
            "null",
            "",
            None,
        ),
    ]
    pages = [
        page(n, body, kind="Ratings", fetched_at=datetime(2024, 12, 1 + n))
        for n, body in enumerate(bodies)
    ]
    failed_page = page(99, [{"y": 1}], http_status=500)
    location = write_tables(tmp_path, history_pages=[*pages * 2, failed_page])
    assert_same_rows(profile_page_fields(spark, location), reference_profile(location))


def make_rating_entry(tracker_id, rating):
    return {
        "rating": rating,
        "movie": {"title": {}, "ids": {"tracker": tracker_id, "tmdb": 603}},
    }


def test_ingest_list_preserves_unknown_fields_and_keeps_latest_fetch(spark, tmp_path):
    landing_dir = str(tmp_path / "zone")
    store = Store(spark, str(tmp_path / "store"))

    def land_list(list_name, *pages):
        arrow_table = pa.Table.from_pylist(
            [row | {"list_name": list_name} for row in pages]
        )
        land_list_pages(spark.createDataFrame(arrow_table), landing_dir)

    def ingest_ratings():
        entries_df = ingest_list(store, landing_dir, "ratings")
        rating_expr = "variant_get(entry, '$.rating', 'int') as rating"
        return values(
            entries_df.selectExpr("tracker_id", rating_expr), "tracker_id", "rating"
        )

    land_list("watchlist", page(1, [make_rating_entry(9, 1)]))
    for path in Path(landing_dir).rglob("part-*"):
        path.write_text("deliberately corrupted")
    land_list(
        "ratings",
        page(
            1,
            [
                make_rating_entry(1, 5),
                make_rating_entry("01", 6),
                7,
                make_rating_entry([], 8),
            ],
        ),
        *(
            page(n, body, page_no=n)
            for n, body in ((2, ""), (3, "[]"), (4, '[{"rating"'))
        ),
        page(5, [make_rating_entry(3, 1)], page_no=5, http_status=500),
    )
    assert ingest_ratings() == ingest_ratings() == [("01", 6), ("1", 5)]
    assert values(
        store.tables["list_quarantine"], "page_no", "element_no", "reason"
    ) == [(1, 3, "no_id"), (1, 4, "no_id"), (4, 0, "bad_page")]
    land_list(
        "ratings",
        page(
            6,
            [make_rating_entry(1, 9), make_rating_entry(2, 2)],
            fetched_at=datetime(2024, 12, 30),
        ),
        page(7, [make_rating_entry("01", 1)], fetched_at=datetime(2024, 12, 1)),
    )
    assert ingest_ratings() == [("01", 6), ("1", 9), ("2", 2)]
    fields_df = with_common_fields(store.tables["list_entries"])
    assert set(values(fields_df, "title", "tmdb")) == {(None, "603")}
    assert sorted(store.tables.files) == ["list_entries", "list_quarantine"]
