-- The ledger's pairs that still link and whose times differ.
-- uses: link_candidates
SELECT * FROM link_candidates SEMI JOIN pair_ledger USING (view_id, history_id) WHERE time_diff <> 0
