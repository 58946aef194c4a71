-- Limits of the run of 2018-10-15 beside defaults seen from November 2018 on.
WITH scores AS (SELECT DISTINCT ACCOUNT_NUM, default_prob FROM score_runs WHERE as_of = DATE '2018-10-15'),
income AS (
  SELECT ACCOUNT_NUM, avg(Avg_Bal) AS est_salary FROM deposit_balances
  WHERE Month_deposit >= DATE '2018-04-01' AND Month_deposit < DATE '2018-10-01' AND length(rtrim(id_number)) = 13
  GROUP BY ACCOUNT_NUM),
outcomes AS (
  SELECT replace(cnic, '-', '') AS ID_NUMBER, coalesce(max(ag), 0) > 0 AS defaulted FROM card_portfolio
  WHERE portfolio_month >= DATE '2018-11-01' AND cnic IS NOT NULL GROUP BY ALL),
salary(salary_band, lo, hi, low, high, very_high) AS (
  VALUES ('>20>30', 20000, 30000, 1.5, 0.5, 0.0), ('>30>40', 30000, 40000, 1.5, 0.5, 0.0),
         ('>40>50', 40000, 50000, 2.0, 1.0, 0.5), ('>50>60', 50000, 60000, 2.0, 1.0, 0.5),
         ('>60>70', 60000, 70000, 2.5, 1.0, 0.5), ('>70>80', 70000, 80000, 3.0, 1.0, 0.5),
         ('>80>90', 80000, 90000, 4.0, 1.0, 0.5), ('>90>100', 90000, 100000, 4.0, 1.0, 0.5),
         ('>100', 100000, 1e15, 5.0, 1.0, 0.5)),
cells AS (
  SELECT salary_band, lo, hi, 'Low-Medium' AS risk_band, 0.0 AS above, 0.6 AS upto, low AS multiplier FROM salary
  UNION ALL SELECT salary_band, lo, hi, 'High', 0.6, 0.8, high FROM salary
  UNION ALL SELECT salary_band, lo, hi, 'Very High', 0.8, 1.0, very_high FROM salary),
accounts AS (
  SELECT s.default_prob, i.est_salary, o.defaulted
  FROM scores s JOIN income i USING (ACCOUNT_NUM)
  JOIN (SELECT DISTINCT ACCOUNT_NUM, ID_NUMBER FROM customer_features) c USING (ACCOUNT_NUM) JOIN outcomes o USING (ID_NUMBER)
  WHERE s.default_prob IS NOT NULL AND i.est_salary IS NOT NULL),
totals AS (
  SELECT salary_band, risk_band, multiplier::DOUBLE AS multiplier, count(est_salary) AS accounts,
         count(*) FILTER (defaulted) AS defaulters, coalesce(sum(est_salary * multiplier), 0)::DOUBLE AS total_limit,
         coalesce(sum(est_salary * multiplier) FILTER (defaulted), 0)::DOUBLE AS defaulted_limit
  FROM cells LEFT JOIN accounts ON est_salary > lo AND est_salary <= hi AND default_prob > above AND default_prob <= upto
  GROUP BY ALL)
SELECT salary_band, risk_band, multiplier, accounts, defaulters, defaulters / nullif(accounts, 0) AS default_rate,
       total_limit, defaulted_limit, defaulted_limit / nullif(total_limit, 0) AS loss_share
FROM totals
