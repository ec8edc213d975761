-- Every guid in the logs or the library that parses, with its agent, key and link.
WITH guids AS (
    SELECT guid FROM server_views UNION SELECT guid FROM staged_views UNION SELECT guid
    FROM library_items
), cut AS (
    SELECT guid, split_part(guid, '?', 1) AS head, strpos(head, '//') - 1 AS colon FROM guids
)
SELECT guid,
       lower(substr(head, 20, colon - 20)) AS agent,
       lower(substr(head, colon + 3)) AS link_key,
       agent || '://' || link_key AS link
FROM cut
WHERE colon >= 21 AND substr(head, colon, 1) = ':'
