-- Whether each download's pages all arrived readable.
WITH downloads AS (
    SELECT download_id, account_id, kind, min(fetched_at) AS started_at, count(*) AS responses,
           count(*) FILTER (http_status <> 200) AS failed_responses,
           bool_or(http_status IN (401, 403)) AS auth_expired,
           max(page_count) FILTER (http_status = 200) AS pages_expected,
           coalesce(list(page_no) FILTER (
               http_status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
           ), []) AS good
    FROM (SELECT DISTINCT * FROM history_pages) GROUP BY ALL
), judged AS (
    SELECT *, [page FOR page IN generate_series(1, pages_expected) IF NOT list_contains(good, page)]
        AS missing
    FROM downloads
)
SELECT * EXCLUDE (good, missing),
       greatest(pages_expected - len(missing), 0) AS pages_good,
       missing[1]::INT AS first_missing_page,
       coalesce(pages_expected >= 1 AND len(missing) = 0, false) AS is_complete
FROM judged
