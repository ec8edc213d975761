-- The open candidates, numbered within their account, view and play.
-- uses: open_candidates
SELECT view_id, history_id, account_id, web_id, time_diff,
       row_number() OVER (PARTITION BY account_id ORDER BY turn) AS account_rank,
       row_number() OVER (PARTITION BY view_id ORDER BY turn) AS view_rank,
       row_number() OVER (PARTITION BY history_id ORDER BY turn) AS play_rank
FROM open_candidates
