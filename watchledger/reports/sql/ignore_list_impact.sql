-- What each account's ignore list keeps from backfill, by cause.
-- uses: ignored_plays
SELECT account_id, cause, count(*) AS plays, count(DISTINCT show_tracker) AS shows,
       count(*) FILTER (history_id NOT IN (SELECT history_id FROM pair_ledger)) AS unpaired_plays
FROM ignored_plays GROUP BY ALL
