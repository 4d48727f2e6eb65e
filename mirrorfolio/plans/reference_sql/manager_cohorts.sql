-- needs: manager_leaderboard
-- Nested top-10, top-20 and top-30 manager cohorts of the leaderboard.
SELECT s.cohort_size, l.rank, l.cik
FROM (VALUES (10), (20), (30)) s(cohort_size)
JOIN manager_leaderboard l ON l.rank <= s.cohort_size
