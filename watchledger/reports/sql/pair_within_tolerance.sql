-- The greedy pairing by distance alone, up to a day, beside the standard one.
-- uses: open_candidates, pair_views_with_plays
WITH RECURSIVE walk AS (
    SELECT view_id, history_id, account_id, time_diff,
           row_number() OVER (ORDER BY abs(time_diff), view_id, history_id) AS turn,
           false AS accepted
    FROM open_candidates WHERE abs(time_diff) <= 86400
    UNION ALL
    SELECT view_id, history_id, account_id, time_diff, turn,
           turn = min(turn) OVER (PARTITION BY view_id)
               AND turn = min(turn) OVER (PARTITION BY history_id)
    FROM (
        FROM walk
        QUALIFY NOT bool_or(accepted) OVER (PARTITION BY view_id)
            AND NOT bool_or(accepted) OVER (PARTITION BY history_id)
    )
)
SELECT view_id, w.history_id, w.account_id, w.time_diff, s.history_id AS standard_history_id
FROM walk w LEFT JOIN pair_views_with_plays s USING (view_id) WHERE accepted
