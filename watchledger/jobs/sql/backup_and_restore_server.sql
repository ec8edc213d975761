-- The original rows that a repair deletes or changes.
-- uses: repair_server_views, repair_item_state
SELECT 'server_views' AS table_name, id,
       if(id IN (SELECT id FROM repair_server_views), 'revert', 'reinsert') AS undo_kind,
       account_id, guid, viewed_at AS restored_time, NULL::BIGINT AS restored_count
FROM (FROM server_views EXCEPT FROM repair_server_views)
UNION ALL
SELECT 'item_state', id,
       if(id IN (SELECT id FROM repair_item_state), 'revert', 'reinsert'),
       account_id, guid, last_viewed_at, view_count
FROM (FROM item_state EXCEPT FROM repair_item_state)
