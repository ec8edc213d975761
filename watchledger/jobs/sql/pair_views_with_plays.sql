-- The greedy pairing. A candidate that comes first for both its view and its play is accepted;
-- the candidates that it rules out are struck, and the rest go on to the next step.
-- uses: open_candidates
WITH RECURSIVE walk AS (
    SELECT view_id, history_id, account_id, time_diff, turn, false AS accepted FROM open_candidates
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
SELECT view_id, history_id, account_id, time_diff,
       if(time_diff = 0, 'exact', 'nearest') AS match_kind, TIMESTAMP '2025-01-01' AS date_added
FROM walk WHERE accepted
