-- The pages and elements that cannot be loaded.
-- uses: page_elements
SELECT response_id, element_no, account_id, kind, page_no, reason
FROM page_elements WHERE reason IS NOT NULL
