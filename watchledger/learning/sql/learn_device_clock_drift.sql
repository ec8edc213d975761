-- The least-squares line through each device's gaps to the nearest plays.
-- uses: link_candidates
WITH nearest AS (
    SELECT c.*, v.device_id, date_diff('second', TIMESTAMP '2024-01-01', c.viewed_at) / 86400 AS x
    FROM link_candidates c JOIN staged_views v ON v.id = c.view_id
    WHERE time_diff IS NOT NULL AND v.device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY abs(time_diff), history_id) = 1
), fitted AS (
    SELECT *, regr_intercept(time_diff, x) OVER device AS a,
           regr_slope(time_diff, x) OVER device AS b
    FROM nearest WHERE abs(time_diff) BETWEEN 1 AND 3600
    WINDOW device AS (PARTITION BY account_id, device_id)
), lines AS (
    SELECT account_id, device_id, count(*) AS samples, max(a) AS intercept, max(b) AS slope,
           sqrt(avg((time_diff - a - b * x) ** 2)) AS spread
    FROM fitted GROUP BY ALL HAVING samples >= 5 AND count(DISTINCT viewed_at::DATE) >= 2
)
SELECT account_id, device_id, samples,
       if(abs(intercept) < 1e-6, 0, intercept) AS offset_seconds,
       if(abs(slope) < 1e-6, 0, slope) AS drift_per_day,
       if(spread < 1e-6, 0, spread) AS rmse
FROM lines
