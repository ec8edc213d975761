-- Each user's views and purchases, paired greedily by distance.
WITH RECURSIVE distinct_events AS (
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_type, event_id ORDER BY ts, user_id) = 1
), walk AS (
    SELECT v.event_id AS view_event_id, p.event_id AS purchase_event_id, user_id,
           epoch_us(p.ts) - epoch_us(v.ts) AS gap_micros,
           row_number() OVER (ORDER BY abs(gap_micros), v.event_id, p.event_id) AS turn,
           false AS accepted
    FROM distinct_events v JOIN distinct_events p USING (user_id)
    WHERE v.event_type = 'view' AND p.event_type = 'purchase'
    UNION ALL
    SELECT view_event_id, purchase_event_id, user_id, gap_micros, turn,
           turn = min(turn) OVER (PARTITION BY view_event_id)
           AND turn = min(turn) OVER (PARTITION BY purchase_event_id)
    FROM (
        FROM walk
        QUALIFY NOT bool_or(accepted) OVER (PARTITION BY view_event_id)
            AND NOT bool_or(accepted) OVER (PARTITION BY purchase_event_id)
    )
)
SELECT view_event_id, purchase_event_id, user_id, gap_micros FROM walk WHERE accepted
