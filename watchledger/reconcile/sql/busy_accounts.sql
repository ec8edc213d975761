-- The accounts whose server has a session.
SELECT account_id FROM server_accounts WHERE server_id IN (SELECT server_id FROM server_sessions)
