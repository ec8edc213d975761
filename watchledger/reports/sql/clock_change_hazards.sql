-- The local times that fit both of New York's offsets, four and five hours, or neither.
-- uses: stored_plays
WITH moments AS (
    SELECT 'server' AS side, id, account_id, viewed_at AS local_at FROM server_views
    UNION ALL
    SELECT 'tracker', history_id, account_id, history_at FROM stored_plays
), readings AS (
    SELECT *, [
        utc FOR utc IN [local_at + INTERVAL 4 HOUR, local_at + INTERVAL 5 HOUR]
        IF timezone('America/New_York', timezone('UTC', utc)) = local_at
    ] AS instants
    FROM moments WHERE local_at IS NOT NULL
)
SELECT side, id, account_id, local_at, if(len(instants) = 2, 'repeated', 'skipped') AS hazard,
       instants[1] AS first_utc, instants[2] AS second_utc
FROM readings WHERE len(instants) <> 1
