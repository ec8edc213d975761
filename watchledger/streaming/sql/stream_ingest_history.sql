-- Every landed play as it was first fetched.
-- uses: delivered_plays
SELECT kind, id, account_id, if(kind = 'movies', title, show_title) AS title,
       if(kind = 'movies', tracker, episode_tracker) AS tracker_id, watched_at,
       fetched_at AS first_fetched_at
FROM delivered_plays WHERE arrival = 1
