-- Declared salary of card holders beside their accounts' proxy income.
WITH profile AS (
  SELECT replace(cnic, '-', '') AS cnic, max(ag) AS max_ag, max(mth_basic_salary) AS mth_basic_salary
  FROM card_portfolio WHERE cnic IS NOT NULL GROUP BY 1),
income AS (
  SELECT ACCOUNT_NUM, avg(Avg_Bal) AS est_salary
  FROM deposit_balances
  WHERE Month_deposit >= DATE '2018-08-01' AND Month_deposit < DATE '2019-02-01'
    AND length(rtrim(id_number)) = 13
  GROUP BY ACCOUNT_NUM)
SELECT c.ACCOUNT_NUM, c.ID_NUMBER, p.mth_basic_salary, i.est_salary,
       CASE WHEN p.max_ag > 0 THEN 'Yes' ELSE 'No' END AS defaulter
FROM customer_features c
JOIN profile p ON c.ID_NUMBER = p.cnic
JOIN income i ON c.ACCOUNT_NUM = i.ACCOUNT_NUM
