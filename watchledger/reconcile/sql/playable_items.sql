-- The library items that can be marked watched.
SELECT * FROM library_items
WHERE (section_type, item_type) IN (('movie', 'movie'), ('show', 'episode'))
