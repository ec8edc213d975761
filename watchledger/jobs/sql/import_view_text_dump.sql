-- The servers' log after a text dump, which cannot tell the text None from null.
SELECT * REPLACE (
    nullif(guid, 'None') AS guid,
    nullif(grandparent_title, 'None') AS grandparent_title,
    nullif(parent_title, 'None') AS parent_title,
    nullif(title, 'None') AS title,
    nullif(thumb_url, 'None') AS thumb_url,
    nullif(grandparent_guid, 'None') AS grandparent_guid
)
FROM server_views
