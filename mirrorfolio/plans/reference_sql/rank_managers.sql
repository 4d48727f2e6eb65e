-- needs: manager_leaderboard
-- The top 20 of the manager leaderboard.
SELECT * FROM manager_leaderboard WHERE rank <= 20
