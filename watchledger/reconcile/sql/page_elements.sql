-- Every element of the successful pages, and a row for each page that is no JSON array.
WITH bodies AS (
    SELECT DISTINCT *, coalesce(json_type(try_cast(body AS JSON)) = 'ARRAY', false) AS readable
    FROM history_pages
    WHERE http_status = 200 AND kind IN ('movies', 'episodes') AND body <> ''
), arrays AS (
    SELECT * EXCLUDE (body), json_extract(if(readable, body, '[null]'), '$[*]') AS plays FROM bodies
), elements AS (
    SELECT * EXCLUDE (plays), unnest(plays) AS play, generate_subscripts(plays, 1) AS place
    FROM arrays
), texts AS (
    SELECT *, play ->> '$.id' AS id_text, left(play ->> '$.watched_at', -1) AS time_text
    FROM elements
)
SELECT *,
       if(readable, place, 0)::INT AS element_no,
       if(regexp_full_match(id_text, '[0-9]+'), try_cast(id_text AS BIGINT), NULL) AS id,
       date_trunc('second', try_cast(time_text AS TIMESTAMP) + INTERVAL 500 MILLISECOND)
           AS watched_at,
       CASE WHEN NOT readable THEN 'bad_page'
            WHEN id_text IS NULL THEN 'no_id'
            WHEN id IS NULL THEN 'bad_id' END AS reason
FROM texts
