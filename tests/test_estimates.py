"""Check that approximate and sampled reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.helpers import (
    account,
    assert_same_rows,
    connect_duckdb,
    to_records,
    values,
    write_tables,
)
from tests.sequential import min_assignment_cost, of, greedy_match
from watchledger.jobs.reach import approx_monthly_reach
from watchledger.reports import estimates
from watchledger.reports.pairing import optimal_pairing_cost, sample_pairs_for_review


@pytest.fixture(params=["awkward", pytest.param("large", marks=pytest.mark.slow)])
def location(request):
    return request.getfixturevalue(request.param)


def test_gap_quantiles(spark, location):
    gaps_by_agent = defaultdict(list)
    for agent, gap in (
        connect_duckdb(location)
        .sql(f"""
            SELECT agent, min(abs(time_diff)) AS gap FROM {of('link_candidates')}
            JOIN {of('guid_links')} USING (guid)
            WHERE time_diff IS NOT NULL GROUP BY agent, view_id ORDER BY gap""")
        .fetchall()
    ):
        gaps_by_agent[agent].append(gap)
        gaps_by_agent["all"].append(gap)
    actual = values(
        estimates.approx_time_gap_quantiles(spark, location),
        "agent",
        "pct",
        "view_count",
        "gap_seconds",
    )
    assert [row[:3] for row in actual] == [
        (a, p, len(gaps_by_agent[a]))
        for a in sorted(gaps_by_agent)
        for p in estimates.PERCENTILES
    ]
    for agent, percentile, view_count, gap in actual:
        min_rank = bisect_left(gaps_by_agent[agent], gap) + 1
        max_rank = bisect_right(gaps_by_agent[agent], gap)
        tolerance = 1 + view_count / 1000
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= view_count * percentile / 100
            <= max_rank + tolerance
        )


def test_monthly_reach(spark, location):
    exact_rows = connect_duckdb(location).sql("""
        WITH views AS (
            SELECT date_trunc('month', viewed_at)::DATE AS month_start, account_id, guid
            FROM server_views
            WHERE account_id IS NOT NULL AND guid IS NOT NULL AND viewed_at IS NOT NULL
        ), months AS (
            SELECT month_start, count(*), count(DISTINCT account_id), count(DISTINCT guid)
            FROM views GROUP BY 1
        )
        SELECT m.*, count(DISTINCT account_id), count(DISTINCT guid)
        FROM months m JOIN views v
            ON date_diff('month', v.month_start, m.month_start) BETWEEN 0 AND 11
        GROUP BY ALL ORDER BY 1""").fetchall()
    result_df = approx_monthly_reach(spark, location)
    for actual, expected in zip(
        values(result_df, *result_df.columns), exact_rows, strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.03
        )


def test_log_overlap(spark, location):
    conn = connect_duckdb(location)
    server_links_sql = f"server_views JOIN {of('guid_links')} USING (guid) WHERE account_id IS NOT NULL"
    key_sets = [
        set(conn.sql(f"SELECT account_id, link FROM {source}").fetchall())
        for source in (server_links_sql, of("play_links"))
    ]
    actual = values(
        estimates.approx_log_overlap(spark, location),
        "agent",
        "server_keys",
        "tracker_keys",
        "shared_keys",
    )
    assert [row[0] for row in actual] == ["imdb", "themoviedb", "thetvdb"]
    for agent, *estimated_counts in actual:
        server_keys, tracker_keys = (
            {key for key in key_set if key[1].startswith(f"{agent}://")}
            for key_set in key_sets
        )
        assert estimated_counts == pytest.approx(
            [len(server_keys), len(tracker_keys), len(server_keys & tracker_keys)],
            abs=0.03 * len(server_keys | tracker_keys),
        )


@pytest.mark.parametrize("share", [0.001, 0.004])
def test_frequent_unpaired_guids(spark, location, share):
    exact_counts = Counter(
        values(
            connect_duckdb(location).sql(
                f"FROM {of('purgeable_views')} WHERE guid IS NOT NULL"
            ),
            "guid",
        )
    )
    total = exact_counts.total()
    actual = to_records(
        estimates.approx_frequent_unpaired_guids(spark, location, share=share)
    )
    assert actual and {
        guid for guid, view_count in exact_counts.items() if view_count >= share * total
    } <= {row["guid"] for row in actual}
    for row in actual:
        assert (
            row["total_views"] == total
            and exact_counts[row["guid"]] >= share / 2 * total
        )
        assert (
            abs(row["estimated_views"] - exact_counts[row["guid"]]) <= share / 4 * total
        )


def test_frequent_guids_when_sketch_exceeds_capacity(spark, tmp_path):
    location = write_tables(
        tmp_path, without=["server_views"], server_accounts=[account()]
    )
    # Per 10,000 synthetic views, 5 guids appear 10 times each and 5 appear 4 times; the rest are unique.
    guid_expr = """case when id % 10000 < 50 then 'frequent ' || id % 5
        when id % 10000 < 70 then 'rare ' || id % 5 else string(id) end"""
    views_df = spark.range(10**6).selectExpr(
        "id", "1L as account_id", "1 as library_section_id", f"{guid_expr} as guid"
    )
    views_df.write.parquet(f"{location}/server_views.parquet")
    actual = dict(
        values(
            estimates.approx_frequent_unpaired_guids(spark, location),
            "guid",
            "estimated_views",
        )
    )
    assert actual == pytest.approx({f"frequent {n}": 1000 for n in range(5)}, abs=250)


def test_review_sample_is_stratified_and_reproducible(spark, location):
    pairs = to_records(connect_duckdb(location).sql(f"""
        SELECT view_id, history_id, account_id, time_diff,
               CASE WHEN time_diff = 0 THEN 'exact' WHEN abs(time_diff) <= 60 THEN 'minute'
                    WHEN abs(time_diff) <= 3600 THEN 'hour' WHEN abs(time_diff) <= 86400 THEN 'day'
                    ELSE 'far' END AS band,
               count(*) OVER (PARTITION BY band) AS band_pairs
        FROM {of('pair_views_with_plays')}"""))
    sample = to_records(sample_pairs_for_review(spark, location, per_band=5))
    assert all(row in pairs for row in sample) and len(
        {row["view_id"] for row in sample}
    ) == len(sample)
    assert Counter(row["band"] for row in sample) == {
        row["band"]: min(5, row["band_pairs"]) for row in pairs
    }
    assert_same_rows(sample_pairs_for_review(spark, location, per_band=5), sample)
    assert values(
        sample_pairs_for_review(spark, location, per_band=5, seed=1), "view_id"
    ) != values(sample, "view_id")


def test_optimal_pairing_cost(spark, location):
    candidates_by_group = defaultdict(list)
    for *group_key, view_id, history_id, view_ts, play_ts in (
        connect_duckdb(location).sql(f"""
            SELECT account_id, agent, link_key, view_id, history_id, epoch(viewed_at)::BIGINT,
                   epoch(history_at)::BIGINT
            FROM {of('open_candidates')} JOIN {of('guid_links')} USING (guid)
            ORDER BY abs(time_diff), view_id, history_id""").fetchall()
    ):
        candidates_by_group[tuple(group_key)].append(
            ((view_id, view_ts), (history_id, play_ts))
        )
    expected = []
    for group_key, candidates in sorted(candidates_by_group.items()):
        view_times, play_times = (
            [ts for _, ts in set(side)] for side in zip(*candidates)
        )
        if min(len(view_times), len(play_times)) >= 2:
            greedy_cost = sum(
                abs(view[1] - play[1]) for view, play in greedy_match(candidates)
            )
            expected.append(
                (
                    *group_key,
                    len(view_times),
                    len(play_times),
                    greedy_cost,
                    min_assignment_cost(view_times, play_times),
                )
            )
    result_df = optimal_pairing_cost(spark, location)
    assert expected and values(result_df, *result_df.columns) == expected
