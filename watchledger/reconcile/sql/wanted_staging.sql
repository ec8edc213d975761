-- What the staging table would hold if it were filled from nothing.
SELECT * REPLACE (
    coalesce(grandparent_title, '') AS grandparent_title,
    coalesce(parent_title, '') AS parent_title,
    coalesce(title, '') AS title
)
FROM server_views
WHERE library_section_id IN (1, 2) AND metadata_type IN (1, 4)
  AND account_id IN (SELECT account_id FROM server_accounts WHERE sync_enabled = 1)
