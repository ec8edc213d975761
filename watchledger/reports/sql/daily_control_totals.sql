-- Both logs' daily totals per synced account, with a running balance.
-- uses: stored_plays, wanted_staging
SELECT account_id, local_date,
       count(*) FILTER (is_play) AS play_count, count(*) FILTER (NOT is_play) AS view_count,
       play_count - view_count AS difference,
       (sum(difference) OVER (PARTITION BY account_id ORDER BY local_date))::BIGINT
           AS running_difference
FROM (
    SELECT account_id, history_at::DATE AS local_date, true AS is_play FROM stored_plays
    UNION ALL
    SELECT account_id, viewed_at::DATE, false FROM wanted_staging
)
WHERE local_date IS NOT NULL
  AND account_id IN (SELECT account_id FROM server_accounts WHERE sync_enabled = 1)
GROUP BY account_id, local_date
