-- The library's copies of the tracker items that have several.
-- uses: playable_items, guid_links, play_links
SELECT *, count(*) OVER same_item AS copies, min(item_id) OVER same_item AS first_item_id
FROM (
    SELECT DISTINCT kind, tracker_id, item_id, guid, library_section_id
    FROM playable_items JOIN guid_links USING (guid) JOIN play_links USING (link)
    WHERE tracker_id IS NOT NULL
)
WINDOW same_item AS (PARTITION BY kind, tracker_id)
QUALIFY copies > 1
