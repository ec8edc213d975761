-- Per device, the median gap of its new pairs and the median deviation from it.
-- uses: pair_views_with_plays
WITH devices AS (
    SELECT v.account_id, v.device_id, list_sort(list(time_diff)) AS gaps
    FROM pair_views_with_plays JOIN staged_views v ON v.id = view_id GROUP BY ALL
), centred AS (
    SELECT *, len(gaps) AS pairs, gaps[(pairs + 1) // 2] AS median_offset FROM devices
)
SELECT account_id, device_id, pairs, len([gap FOR gap IN gaps IF gap = 0]) AS exact_pairs,
       median_offset,
       list_sort([abs(gap - median_offset) FOR gap IN gaps])[(pairs + 1) // 2] AS median_deviation,
       greatest(abs(gaps[1]), abs(gaps[-1])) AS max_gap
FROM centred
