-- One ordered timeline per account, with each paired watch once.
-- uses: stored_plays
WITH watches AS (
    SELECT coalesce(p.account_id, v.account_id) AS account_id,
           CASE WHEN v.id IS NULL THEN 'tracker' WHEN p.history_id IS NULL THEN 'server'
               ELSE 'both' END AS side,
           p.history_id, v.id AS view_id,
           if(p.history_id IS NULL, v.viewed_at, p.history_at) AS local_at
    FROM stored_plays p
    LEFT JOIN pair_ledger l ON l.history_id = p.history_id
    FULL JOIN staged_views v ON v.id = l.view_id
)
SELECT account_id, row_number() OVER timeline AS seq, side, history_id, view_id, local_at,
       date_diff('second', lag(local_at) OVER timeline, local_at) AS seconds_since_previous
FROM watches
WINDOW timeline AS (
    PARTITION BY account_id ORDER BY local_at NULLS LAST, history_id NULLS LAST, view_id NULLS LAST
)
