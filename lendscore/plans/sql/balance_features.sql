-- Mean balance per account in each of the five months before 2019-02 and overall.
WITH w AS (
  SELECT ACCOUNT_NUM, Avg_Bal,
         (year(Month_deposit) * 12 + month(Month_deposit)) - (2018 * 12 + 9) + 1 AS m
  FROM deposit_balances
  WHERE Month_deposit >= DATE '2018-09-01' AND Month_deposit < DATE '2019-02-01')
SELECT ACCOUNT_NUM,
       avg(Avg_Bal) FILTER (WHERE m = 1) AS Avg_Bal_Month1,
       avg(Avg_Bal) FILTER (WHERE m = 2) AS Avg_Bal_Month2,
       avg(Avg_Bal) FILTER (WHERE m = 3) AS Avg_Bal_Month3,
       avg(Avg_Bal) FILTER (WHERE m = 4) AS Avg_Bal_Month4,
       avg(Avg_Bal) FILTER (WHERE m = 5) AS Avg_Bal_Month5,
       avg(Avg_Bal) AS avg_deposit_bal
FROM w GROUP BY ACCOUNT_NUM
