-- The connected sets of views and plays, found by closing "shares a play" transitively.
-- uses: link_candidates
WITH RECURSIVE edges AS (
    SELECT view_id, history_id, account_id FROM link_candidates WHERE history_id IS NOT NULL
), rivals AS (
    SELECT DISTINCT a.view_id, b.view_id AS other FROM edges a JOIN edges b USING (history_id)
), reachable AS (
    FROM rivals
    UNION
    SELECT r.view_id, step.other FROM reachable r JOIN rivals step ON step.view_id = r.other
)
SELECT first_view_id, min(history_id) AS first_history_id, account_id,
       count(DISTINCT view_id) AS view_count, count(DISTINCT history_id) AS play_count,
       count(*) AS candidate_count, candidate_count = view_count * play_count AS fully_linked
FROM edges JOIN (SELECT view_id, min(other) AS first_view_id FROM reachable GROUP BY view_id)
    USING (view_id)
GROUP BY first_view_id, account_id
