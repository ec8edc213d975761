-- What each of the two deliveries of pages brought. A delivery without pages has no counters.
WITH batches AS (
    SELECT (fetched_at >= '2024-12-28')::BIGINT AS batch_id,
           count(*) AS rows_read,
           count(*) AS rows_handled,
           count(*) FILTER (http_status <> 200) AS failed_deliveries,
           count(*) FILTER (http_status IN (401, 403)) AS auth_failures,
           coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM history_pages GROUP BY ALL
)
SELECT 'ingest' AS stream, *
FROM (UNPIVOT batches ON * EXCLUDE (batch_id) INTO NAME counter VALUE total)
