-- Linked, exact and paired views by section and agent, with subtotals.
-- uses: link_candidates, guid_links
SELECT ['agent', 'section', 'total'][1 + grouping(agent) + grouping(library_section_id)] AS grain,
       library_section_id, agent, count(*) AS view_count,
       count(*) FILTER (id IN (SELECT view_id FROM link_candidates WHERE history_id IS NOT NULL))
           AS linked_views,
       count(*) FILTER (id IN (SELECT view_id FROM link_candidates WHERE time_diff = 0))
           AS exact_views,
       count(*) FILTER (id IN (SELECT view_id FROM pair_ledger)) AS paired_views,
       avg((id IN (SELECT view_id FROM link_candidates WHERE history_id IS NOT NULL))::INT)
           AS link_rate
FROM staged_views LEFT JOIN guid_links USING (guid)
GROUP BY ROLLUP (library_section_id, agent)
HAVING count(*) > 0
