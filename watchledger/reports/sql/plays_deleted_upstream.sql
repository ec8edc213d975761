-- The stored plays that their account's latest complete download does not list.
-- uses: download_completeness, delivered_plays, stored_plays
WITH latest AS (
    FROM download_completeness WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY account_id, kind ORDER BY started_at DESC,
        download_id DESC) = 1
)
SELECT p.kind, p.history_id, p.account_id, p.watched_at, d.download_id, l.view_id
FROM stored_plays p
JOIN latest d ON d.account_id = p.account_id AND d.kind = p.kind
LEFT JOIN pair_ledger l ON l.history_id = p.history_id
WHERE p.date_added < timezone('America/New_York', timezone('UTC', d.started_at))
  AND NOT EXISTS (
      FROM delivered_plays x
      WHERE x.download_id = d.download_id AND x.account_id = d.account_id AND x.kind = d.kind
        AND x.id = p.history_id
  )
