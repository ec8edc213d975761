-- The candidates do not depend on how the two sides are stored.
-- uses: link_candidates
SELECT * FROM link_candidates
