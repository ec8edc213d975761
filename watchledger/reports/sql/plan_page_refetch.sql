-- What each synced account's latest download of each kind leaves to do.
-- uses: download_completeness
WITH latest AS (
    FROM download_completeness
    QUALIFY row_number() OVER (PARTITION BY account_id, kind ORDER BY started_at DESC,
        download_id DESC) = 1
), wanted AS (
    SELECT account_id, unnest(['movies', 'episodes']) AS kind FROM server_accounts
    WHERE sync_enabled = 1
)
SELECT account_id, kind,
       if(download_id IS NULL, 'download', if(auth_expired, 'login', 'resume')) AS action,
       download_id, coalesce(first_missing_page, 1) AS from_page,
       if(pages_expected >= 1, pages_expected - pages_good, NULL) AS pages_missing
FROM wanted LEFT JOIN latest USING (account_id, kind)
WHERE is_complete IS NOT TRUE
