-- The candidates that can still pair, numbered in the order in which they are tried.
-- uses: link_candidates
SELECT *, row_number() OVER (
    ORDER BY time_diff <> 0, lower(web_id), season_number NULLS FIRST, episode_number NULLS FIRST,
             abs(time_diff), view_id, history_id
) AS turn
FROM link_candidates
WHERE time_diff IS NOT NULL
  AND view_id NOT IN (SELECT view_id FROM pair_ledger)
  AND history_id NOT IN (SELECT history_id FROM pair_ledger)
