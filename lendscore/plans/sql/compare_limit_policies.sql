-- Offers and limits of the run of 2019-02-15 under the current risk bands and under edges at 0.5 and 0.75.
WITH scores AS (SELECT DISTINCT ACCOUNT_NUM, default_prob FROM score_runs WHERE as_of = DATE '2019-02-15'),
income AS (
  SELECT ACCOUNT_NUM, avg(Avg_Bal) AS est_salary FROM deposit_balances
  WHERE Month_deposit >= DATE '2018-08-01' AND Month_deposit < DATE '2019-02-01' AND length(rtrim(id_number)) = 13
  GROUP BY ACCOUNT_NUM),
policy(salary_band, lo, hi, low, high, very_high) AS (
  VALUES ('<=20', -1, 20000, NULL, NULL, NULL), ('>20>30', 20000, 30000, 1.5, 0.5, 0.0), ('>30>40', 30000, 40000, 1.5, 0.5, 0.0),
         ('>40>50', 40000, 50000, 2.0, 1.0, 0.5), ('>50>60', 50000, 60000, 2.0, 1.0, 0.5),
         ('>60>70', 60000, 70000, 2.5, 1.0, 0.5), ('>70>80', 70000, 80000, 3.0, 1.0, 0.5),
         ('>80>90', 80000, 90000, 4.0, 1.0, 0.5), ('>90>100', 90000, 100000, 4.0, 1.0, 0.5),
         ('>100', 100000, 1e15, 5.0, 1.0, 0.5)),
edges(name, first, second) AS (VALUES ('now', 0.6, 0.8), ('then', 0.5, 0.75)),
limits AS (
  SELECT s.ACCOUNT_NUM, coalesce(p.salary_band, 'none') AS salary_band, e.name,
         coalesce(i.est_salary * CASE WHEN s.default_prob > 0 AND s.default_prob <= e.first THEN p.low
           WHEN s.default_prob > e.first AND s.default_prob <= e.second THEN p.high
           WHEN s.default_prob > e.second AND s.default_prob <= 1 THEN p.very_high END, 0) AS credit_limit
  FROM scores s LEFT JOIN income i USING (ACCOUNT_NUM) LEFT JOIN policy p ON i.est_salary > p.lo AND i.est_salary <= p.hi
  CROSS JOIN edges e),
paired AS (
  SELECT ACCOUNT_NUM, salary_band, max(credit_limit) FILTER (name = 'now') AS now, max(credit_limit) FILTER (name = 'then') AS later
  FROM limits GROUP BY ALL)
SELECT salary_band, count(*) AS accounts, count(*) FILTER (now > 0) AS current_offers, count(*) FILTER (later > 0) AS proposed_offers,
       sum(now) AS current_total, sum(later) AS proposed_total, count(*) FILTER (later > now) AS raised,
       count(*) FILTER (later < now) AS lowered
FROM paired GROUP BY salary_band
