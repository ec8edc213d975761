-- How long plays took to be stored, per kind and month.
-- uses: stored_plays
WITH months AS (
    SELECT kind, date_trunc('month', date_added)::DATE AS month_start,
           list_sort(list(date_diff('second', history_at, date_added))) AS lags
    FROM stored_plays WHERE watched_at IS NOT NULL GROUP BY ALL
)
SELECT kind, month_start, len(lags) AS plays, len([x FOR x IN lags IF x > 172800]) AS late_plays,
       lags[(plays + 1) // 2] AS median_lag, lags[(95 * plays + 99) // 100] AS p95_lag,
       lags[-1] AS max_lag
FROM months
