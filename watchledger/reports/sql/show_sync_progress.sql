-- Per account and show, the played episodes that the server knows and the first one it lacks.
-- uses: play_links, guid_links
WITH seen AS (
    SELECT history_id FROM server_views JOIN guid_links USING (guid)
    JOIN play_links USING (account_id, link)
), episodes AS (
    SELECT account_id, show_tracker, [season_number, episode_number] AS episode, count(*) AS plays,
           bool_or(id IN (FROM seen)) AS on_server, max(watched_at) AS watched_at
    FROM history_episodes
    WHERE show_tracker IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, show_tracker, sum(plays)::BIGINT AS plays, count(*) AS episodes_played,
       count(*) FILTER (on_server) AS episodes_on_server,
       (min(episode) FILTER (NOT on_server))[1] AS first_gap_season,
       (min(episode) FILTER (NOT on_server))[2] AS first_gap_episode,
       max(watched_at) AS last_watched_at
FROM episodes GROUP BY ALL
