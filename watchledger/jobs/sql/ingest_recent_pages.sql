-- The plays that a load of first pages only adds.
-- uses: delivered_plays, stored_plays
SELECT kind, id, account_id, if(kind = 'movies', title, show_title) AS title, watched_at,
       response_id
FROM delivered_plays d
WHERE page_no <= 1 AND NOT EXISTS (FROM stored_plays s WHERE s.kind = d.kind
    AND s.history_id = d.id)
QUALIFY arrival = min(arrival) OVER (PARTITION BY kind, id)
