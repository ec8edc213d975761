-- The staged views by agent and by the strictest comparison under which they find a play.
-- uses: guid_links, stored_plays
WITH addresses AS (
    SELECT v.id AS view_id, v.account_id, substr(split_part(v.guid, '?', 1), 20) AS address
    FROM staged_views v JOIN guid_links g ON g.guid = v.guid
    UNION ALL SELECT NULL, account_id, left(primary_token, -1) FROM stored_plays
    UNION ALL SELECT NULL, account_id, left(tmdb_token, -1) FROM stored_plays
), spelt AS (
    SELECT *, replace(replace(replace(translate(strip_accents(lower(address)), 'øđħł', 'odhl'),
                  'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe') AS plain
    FROM addresses
), judged AS (
    SELECT v.view_id, v.account_id, v.address, split_part(v.plain, '://', 1) AS agent,
           CASE WHEN bool_or(p.address = v.address) THEN 'same'
                WHEN bool_or(lower(p.address) = lower(v.address)) THEN 'case'
                WHEN count(p.address) > 0 THEN 'accents'
                ELSE 'no_play' END AS spelling
    FROM spelt v
    LEFT JOIN (FROM spelt WHERE view_id IS NULL) p
        ON p.account_id = v.account_id AND p.plain = v.plain
    WHERE v.view_id IS NOT NULL
    GROUP BY v.view_id, v.account_id, v.address, v.plain
)
SELECT agent, spelling, count(DISTINCT (account_id, address)) AS items, count(*) AS view_count,
       count(*) FILTER (view_id NOT IN (SELECT view_id FROM pair_ledger)) AS unpaired_views
FROM judged
GROUP BY agent, spelling
