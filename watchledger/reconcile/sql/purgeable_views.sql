-- The server views that a repair deletes once their server is idle.
SELECT * FROM server_views
WHERE library_section_id IN (1, 2)
  AND account_id IN (SELECT account_id FROM server_accounts WHERE sync_enabled = 1)
  AND id NOT IN (SELECT view_id FROM pair_ledger)
