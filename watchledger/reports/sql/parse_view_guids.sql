-- Every server view's agent and key.
-- uses: guid_links
SELECT id AS view_id, agent, link_key,
       coalesce(agent IN ('imdb', 'themoviedb', 'thetvdb'), false) AS known_agent
FROM server_views LEFT JOIN guid_links USING (guid)
