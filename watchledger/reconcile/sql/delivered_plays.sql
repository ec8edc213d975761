-- Every loadable delivery of a play, flattened, and numbered from the earliest and the latest.
-- uses: page_elements
SELECT kind, id, account_id, download_id, response_id, page_no, fetched_at, watched_at,
       play ->> '$.movie.title' AS title,
       try_cast(play ->> '$.movie.year' AS INT) AS movie_year,
       play ->> '$.movie.ids.tmdb' AS tmdb,
       play ->> '$.movie.ids.imdb' AS imdb,
       play ->> '$.movie.ids.slug' AS slug,
       play ->> '$.movie.ids.tracker' AS tracker,
       play ->> '$.show.title' AS show_title,
       try_cast(play ->> '$.show.year' AS INT) AS show_year,
       try_cast(play ->> '$.episode.season' AS INT) AS season_number,
       try_cast(play ->> '$.episode.number' AS INT) AS episode_number,
       play ->> '$.episode.title' AS episode_title,
       play ->> '$.show.ids.tracker' AS show_tracker,
       play ->> '$.show.ids.slug' AS show_slug,
       play ->> '$.show.ids.tvdb' AS show_tvdb,
       play ->> '$.show.ids.imdb' AS show_imdb,
       play ->> '$.show.ids.tmdb' AS show_tmdb,
       play ->> '$.show.ids.tvrage' AS show_tvrage,
       play ->> '$.episode.ids.tracker' AS episode_tracker,
       play ->> '$.episode.ids.tvdb' AS episode_tvdb,
       play ->> '$.episode.ids.imdb' AS episode_imdb,
       play ->> '$.episode.ids.tmdb' AS episode_tmdb,
       play ->> '$.episode.ids.tvrage' AS episode_tvrage,
       row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at, response_id, element_no)
           AS arrival,
       count(*) OVER (PARTITION BY kind, id) AS arrivals
FROM page_elements
WHERE reason IS NULL
