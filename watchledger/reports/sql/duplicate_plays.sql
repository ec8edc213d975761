-- The plays that follow another of the same item within ten minutes.
-- uses: stored_plays
WITH marked AS (
    SELECT *, coalesce(date_diff('second', lag(watched_at) OVER item, watched_at) > 600, true)
        AS opens
    FROM stored_plays WHERE tracker_id IS NOT NULL AND watched_at IS NOT NULL
    WINDOW item AS (PARTITION BY account_id, kind, tracker_id ORDER BY watched_at, history_id)
)
SELECT kind, history_id, account_id, tracker_id,
       last_value(if(opens, history_id, NULL) IGNORE NULLS) OVER item AS kept_history_id,
       date_diff('second', max(if(opens, watched_at, NULL)) OVER item, watched_at)
           AS seconds_after_kept
FROM marked
WINDOW item AS (PARTITION BY account_id, kind, tracker_id ORDER BY watched_at, history_id)
QUALIFY NOT opens
