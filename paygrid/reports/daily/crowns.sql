-- Gift senders per day and region who showed a crown.
SELECT c.day AS dt,
       u.locale AS region,
       COUNT_IF(c.crown_levels > 0) AS crowned_users
FROM daily_crown_levels c
JOIN users_data u ON u.userid = c.fromuserid
WHERE c.day >= add_months(trunc(:as_of, 'MM'), -3)
  AND c.day < :as_of
GROUP BY ALL
