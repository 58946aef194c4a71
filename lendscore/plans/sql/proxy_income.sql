-- Mean balance per account over the six whole months before 2019-02-15.
SELECT ACCOUNT_NUM, avg(Avg_Bal) AS est_salary
FROM deposit_balances
WHERE Month_deposit >= DATE '2018-08-01' AND Month_deposit < DATE '2019-02-01'
  AND length(rtrim(id_number)) = 13
GROUP BY ACCOUNT_NUM
