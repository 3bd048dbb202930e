-- All milestones of the cohort registered between :start and :end (both inclusive):
-- each cohort user's first touch of every product, over all time, plus one
-- registered_date row per sign-up row inside the period. The bounds are bound
-- parameters; text that is not a timestamp raises an error.
WITH cohort AS (
    SELECT DISTINCT user_id FROM {app_users}
    WHERE user_id IS NOT NULL
      AND registered_date BETWEEN
          coalesce(try_cast(:start AS TIMESTAMP_NTZ), raise_error('invalid start timestamp'))
          AND coalesce(try_cast(:end AS TIMESTAMP_NTZ), raise_error('invalid end timestamp'))
),
touches AS (
    SELECT user_id,
           CASE arcade_type WHEN 2 THEN 'Poker' WHEN 3 THEN 'Rummy' WHEN 9 THEN 'Ludo' END AS label,
           date_added AS ts
    FROM {arcade_txns} WHERE arcade_type IN (2, 3, 9)
    UNION ALL
    SELECT user_id, 'DFS', date_added FROM {fantasy_txns}
    WHERE admin_status = 2 AND league_status = 1
    UNION ALL
    SELECT userid, 'Stats_Pro', createdat FROM {bids}
    WHERE marketid IN (SELECT marketid FROM {markets} WHERE marketstatus = 3)
    UNION ALL
    SELECT user_id, 'Stats_Pro', transaction_date FROM {stats_txns}
    UNION ALL
    SELECT user_id, 'Predictor_Leagues', date_added FROM {league_entries}
    UNION ALL
    SELECT user_id, 'Player_Stocks', transaction_date FROM {stock_txns}
    UNION ALL
    SELECT user_id, 'deposit', date_added FROM {payments} WHERE status = 1
)
SELECT user_id, label AS play_type, min(ts) AS ftp
FROM touches
WHERE ts IS NOT NULL AND user_id IN (SELECT user_id FROM cohort)
GROUP BY user_id, label
UNION ALL
SELECT user_id, 'registered_date' AS play_type, registered_date AS ftp
FROM {app_users}
WHERE user_id IS NOT NULL
  AND registered_date BETWEEN
      coalesce(try_cast(:start AS TIMESTAMP_NTZ), raise_error('invalid start timestamp'))
      AND coalesce(try_cast(:end AS TIMESTAMP_NTZ), raise_error('invalid end timestamp'))
