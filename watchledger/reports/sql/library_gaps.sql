-- The hundred movies and shows with the most accounts whose plays the library lookup misses.
-- uses: stored_plays, playable_items
WITH gaps AS (
    SELECT if(kind = 'movies', kind, 'shows') AS kind, title_id AS tracker_id,
           last(title ORDER BY history_id) AS title, count(DISTINCT account_id) AS accounts,
           count(*) AS plays
    FROM stored_plays
    WHERE title_id IS NOT NULL
      AND NOT EXISTS (FROM playable_items WHERE contains(guid, primary_token)
          OR contains(guid, tmdb_token))
    GROUP BY ALL
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY accounts DESC, plays DESC,
    tracker_id))::INT AS gap_rank,
       tracker_id, title, accounts, plays
FROM gaps QUALIFY gap_rank <= 100
