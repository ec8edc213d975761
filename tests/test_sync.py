"""Compare full sync runs, and reports that simulate part of a run, with the sequential model."""

from datetime import timedelta
from itertools import count

from tests.helpers import RUN_TIME, assert_same_rows, to_records
from tests.sequential import SequentialRun, of
from watchledger import schemas
from watchledger.reports.coverage import unpaired_play_reasons, unpaired_view_reasons
from watchledger.reports.downloads import page_cap_losses, unsafe_purges
from watchledger.reports.pairing import rematch_ledger_diff
from watchledger.settings import Settings
from watchledger.sources.store import Store
from watchledger.streaming.pages import stream_sync

CHANGES_JOIN_SQL = "original_views o FULL JOIN server_views v USING (id)"


def net_changes_sql(table, original_table, time_expr, count_expr):
    old_subquery, new_subquery = (
        f"(SELECT id, account_id, guid, {time_expr} AS t, {count_expr} AS n FROM {name})"
        for name in (original_table, table)
    )
    return f"""
        SELECT '{table}' AS table_name,
               if(o.id IS NULL, 'insert', if(v.id IS NULL, 'delete', 'update')) AS change_kind,
               o.id AS row_id, server_id, coalesce(o.account_id, v.account_id) AS account_id,
               coalesce(o.guid, v.guid) AS guid, o.t AS old_time, v.t AS new_time,
               o.n AS old_count, v.n AS new_count
        FROM {old_subquery} o FULL JOIN {new_subquery} v USING (id)
        LEFT JOIN server_accounts a ON a.account_id = coalesce(o.account_id, v.account_id)
        WHERE (o.id, o.t, o.n) IS DISTINCT FROM (v.id, v.t, v.n)"""


def test_stream_sync_matches_model_and_is_idempotent(spark, location, tmp_path):
    model = SequentialRun(location)
    model.copy("history_pages", "all_pages")
    for day, comparison in enumerate(("<", ">=")):
        model.copy(
            f"all_pages WHERE fetched_at {comparison} '2024-12-28'", "history_pages"
        )
        model.run(RUN_TIME + timedelta(days=day))
    settings = Settings(output=str(tmp_path))
    assert_same_rows(stream_sync(spark, location, settings), model.server_log())

    version = Store(spark, settings.output).version
    assert_same_rows(stream_sync(spark, location, settings), model.server_log())
    assert Store(spark, settings.output).version == version


def build_paired_model(location):
    model = SequentialRun(location)
    model.stage()
    model.pair()
    model.copy(of("link_candidates"), "candidates")
    return model


def test_unpaired_view_reasons(spark, location):
    expected = build_paired_model(location).sql(f"""
        SELECT v.id AS view_id, v.account_id, v.guid, CASE
            WHEN s.id IS NULL THEN 'not_staged'
            WHEN coalesce(agent, '') NOT IN ('imdb', 'themoviedb', 'thetvdb') THEN 'unknown_agent'
            WHEN v.id IN (SELECT view_id FROM candidates WHERE history_id IS NULL) THEN 'no_play'
            WHEN v.id NOT IN (SELECT view_id FROM candidates WHERE time_diff IS NOT NULL)
                THEN 'no_time'
            ELSE 'surplus' END AS reason
        FROM {of('purgeable_views')} v
        LEFT JOIN staged_views s USING (id)
        LEFT JOIN {of('guid_links')} g ON g.guid = s.guid""")
    assert_same_rows(unpaired_view_reasons(spark, location), expected)


def test_unpaired_play_reasons(spark, location):
    expected = build_paired_model(location).sql(f"""
        SELECT kind, history_id, account_id, CASE
            WHEN history_id IN (SELECT history_id FROM {of('ignored_plays')}) THEN 'ignored'
            WHEN history_id IN (SELECT history_id
                FROM candidates ANTI JOIN pair_ledger USING (view_id))
                THEN 'blocked'
            WHEN coalesce(primary_token, tmdb_token) IS NULL THEN 'no_ids'
            WHEN history_id IN (SELECT history_id FROM {of('backfill_actions')}) THEN 'backfill'
            ELSE 'not_in_library' END AS reason
        FROM {of('stored_plays')} ANTI JOIN pair_ledger USING (history_id)""")
    assert_same_rows(unpaired_play_reasons(spark, location), expected)


def test_rematch_ledger_diff(spark, location):
    model = SequentialRun(location)
    model.copy("pair_ledger", "old_ledger")
    model.empty("pair_ledger").pair()
    expected = model.sql("""
        SELECT view_id, if(o.view_id IS NULL, 'added', if(n.view_id IS NULL, 'dropped', 'changed'))
            AS change_kind,
               o.history_id AS old_history_id, n.history_id AS new_history_id,
               time_diff AS new_time_diff
        FROM old_ledger o FULL JOIN accepted n USING (view_id)
        WHERE o.history_id IS DISTINCT FROM n.history_id""")
    assert_same_rows(rematch_ledger_diff(spark, location), expected)


def test_page_cap_losses(spark, location):
    model = SequentialRun(location)
    for load_type, page_filter in (("full", "true"), ("capped", "page_no <= 1")):
        model.empty(*schemas.STORE_TABLES).copy(
            f"history_pages WHERE {page_filter}", "history_pages"
        )
        model.ingest()
        model.stage()
        model.copy(of("stored_plays"), f"{load_type}_plays")
        linked_sql = f"{of('link_candidates')} WHERE history_id IS NOT NULL"
        model.copy(
            f"(SELECT DISTINCT account_id, view_id FROM {linked_sql})",
            f"{load_type}_linked",
        )
    expected = model.sql("""
        SELECT account_id, count(*) AS plays_full,
               (SELECT count(*) FROM capped_plays WHERE account_id = p.account_id) AS plays_capped,
               (SELECT count(*) FROM full_linked WHERE account_id = p.account_id) AS views_linked,
               (SELECT count(*) FROM (FROM full_linked EXCEPT FROM capped_linked)
                WHERE account_id = p.account_id) AS views_lost
        FROM full_plays p GROUP BY account_id""")
    assert any(row["views_lost"] for row in to_records(expected))
    assert_same_rows(page_cap_losses(spark, location), expected)


def test_unsafe_purges(spark, location):
    model = SequentialRun(location)
    model.ingest()
    model.stage()
    model.pair()
    expected = model.sql(f"""
        SELECT account_id, kind, views_at_risk, oldest_view_at,
               count(download_id) AS partial_downloads
        FROM (
            SELECT account_id, if(metadata_type = 1, 'movies', 'episodes') AS kind,
                   count(*) AS views_at_risk, min(viewed_at) AS oldest_view_at
            FROM {of('purgeable_views')} WHERE metadata_type IN (1, 4) GROUP BY ALL)
        LEFT JOIN {of('download_completeness')} USING (account_id, kind)
        GROUP BY ALL HAVING count(*) FILTER (is_complete) = 0""")
    assert_same_rows(unsafe_purges(spark, location), expected)
