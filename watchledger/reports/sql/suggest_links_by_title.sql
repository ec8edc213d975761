-- For each free, unlinked view, the free play with the most similar title within three hours.
-- uses: link_candidates, stored_plays
WITH compared AS (
    SELECT v.id AS view_id, p.history_id, v.account_id,
           trim(lower(if(v.metadata_type = 1, v.title, v.grandparent_title)), ' ') AS ours,
           trim(lower(p.title), ' ') AS theirs,
           date_diff('second', v.viewed_at, p.history_at) AS time_diff
    FROM staged_views v JOIN stored_plays p ON p.account_id = v.account_id
    WHERE v.id IN (SELECT view_id FROM link_candidates WHERE history_id IS NULL)
      AND v.id NOT IN (SELECT view_id FROM pair_ledger)
      AND p.history_id NOT IN (SELECT history_id FROM pair_ledger)
      AND (v.metadata_type = 1 AND p.kind = 'movies'
           OR v.metadata_type = 4 AND p.season_number = v.parent_index
               AND p.episode_number = v.item_index)
      AND abs(time_diff) <= 10800 AND ours <> '' AND theirs <> ''
), measured AS (
    -- DuckDB counts edits in bytes, so each pair's code points are first mapped to single bytes.
    SELECT *, list_distinct(string_split(ours || theirs, '')) AS alphabet,
           levenshtein(
               array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(ours, '')],
                   ''),
               array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(theirs, '')],
                   '')
           )::INT AS title_distance
    FROM compared
)
SELECT view_id, history_id, account_id, title_distance, time_diff
FROM measured WHERE title_distance <= 2
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY title_distance, abs(time_diff),
    history_id) = 1
