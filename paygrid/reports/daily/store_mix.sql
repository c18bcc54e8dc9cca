-- Settled revenue per day and region through each of the three store channels.
SELECT CAST(p.datecreated AS DATE) AS dt,
       u.locale AS region,
       SUM(p.total_amountdollars) FILTER (WHERE p.storename = 'IOS') AS ios_gross,
       SUM(p.total_amountdollars) FILTER (WHERE p.storename = 'GOOGLE_PLAY') AS play_gross,
       SUM(p.total_amountdollars) FILTER (WHERE p.storename = 'WEB') AS web_gross
FROM purchase_ledger p
JOIN users_data u ON u.userid = p.userid
WHERE u.terminated = 0
  AND p.status IN ('COMPLETED', 'AUTHORIZED')
  AND p.datecreated >= add_months(trunc(:as_of, 'MM'), -3)
  AND p.datecreated < :as_of
GROUP BY ALL
