-- Each server view with each rule that it breaks.
WITH judged AS (
    SELECT id, account_id, unnest([
        if(NOT EXISTS (FROM server_accounts a WHERE a.account_id = v.account_id), 'no_account',
            NULL),
        if(coalesce(guid, '') = '', 'no_guid', NULL),
        if(guid <> '' AND NOT EXISTS (FROM library_items i WHERE i.guid = v.guid), 'not_in_library',
            NULL),
        if(viewed_at IS NULL, 'no_time', NULL),
        if(viewed_at < originally_available_at, 'before_release', NULL),
        if(EXISTS (
            FROM server_views o
            WHERE o.id < v.id AND o.account_id = v.account_id AND o.guid = v.guid
                AND o.viewed_at = v.viewed_at
        ), 'repeat', NULL)
    ]) AS rule_name
    FROM server_views v
)
SELECT id AS view_id, rule_name, account_id FROM judged WHERE rule_name IS NOT NULL
