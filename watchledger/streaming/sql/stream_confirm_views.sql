-- Each timed view with every linked play within an hour of it, or as unconfirmed.
-- uses: link_candidates
SELECT v.id AS view_id, c.history_id, v.account_id, v.viewed_at, c.time_diff,
       c.history_id IS NOT NULL AS confirmed
FROM staged_views v LEFT JOIN link_candidates c ON c.view_id = v.id AND abs(c.time_diff) <= 3600
WHERE v.viewed_at IS NOT NULL
