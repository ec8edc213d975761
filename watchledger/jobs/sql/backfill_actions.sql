-- One action per missing play and playable item whose guid contains one of its tokens.
-- uses: missing_plays, playable_items
SELECT item_id, history_id, account_id, guid, library_section_id,
       TIMESTAMP '2025-01-01' AS marked_at
FROM missing_plays
JOIN playable_items ON contains(guid, primary_token) OR contains(guid, tmdb_token)
