-- Per server, the most common lead of unpaired views over their nearest plays, in quarter hours.
-- uses: link_candidates
WITH nearest AS (
    FROM link_candidates ANTI JOIN pair_ledger USING (view_id) WHERE abs(time_diff) <= 86400
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY abs(time_diff), history_id) = 1
), votes AS (
    SELECT server_id, timezone('America/New_York', timezone('UTC', viewed_at)) - viewed_at AS season,
           900 * floor(0.5 - time_diff / 900)::BIGINT AS shift, count(*) AS votes
    FROM nearest JOIN server_accounts USING (account_id) GROUP BY ALL
), winners AS (
    SELECT *, sum(votes) OVER (PARTITION BY server_id, season) AS voters,
           abs(shift) >= 3600 AND votes > voters / 2 AS shifted
    FROM votes
    QUALIFY row_number() OVER (
        PARTITION BY server_id, season ORDER BY votes DESC, abs(shift), shift
    ) = 1
)
SELECT server_id, first(shift ORDER BY votes DESC, abs(shift), shift) AS shift_seconds,
       sum(votes)::BIGINT AS agreeing_views, sum(voters)::BIGINT AS voting_views,
       bool_or(shifted AND votes >= 5) OR sum(if(shifted, votes, 0)) > voting_views / 2
           AS in_other_zone
FROM winners GROUP BY server_id HAVING voting_views >= 5
