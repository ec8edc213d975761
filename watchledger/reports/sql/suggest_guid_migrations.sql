-- The library item that succeeded each logged guid which the library no longer has.
-- uses: guid_links, playable_items, play_links
WITH stranded AS (
    SELECT guid, link, count(*) AS view_count
    FROM server_views ANTI JOIN library_items USING (guid) JOIN guid_links USING (guid) GROUP BY ALL
), routes AS (
    SELECT DISTINCT link, link AS other, NULL::BIGINT AS supporting_plays FROM stranded
    UNION ALL
    SELECT a.link, b.link, count(*)
    FROM play_links a JOIN play_links b USING (history_id) WHERE a.link <> b.link GROUP BY ALL
)
SELECT s.guid, view_count, item_id, i.guid AS library_guid, supporting_plays
FROM stranded s
JOIN routes USING (link)
JOIN (FROM playable_items JOIN guid_links USING (guid)) i ON i.link = other
QUALIFY row_number() OVER (PARTITION BY s.guid ORDER BY supporting_plays DESC NULLS FIRST,
    item_id) = 1
