-- Credit limits of the runs of 2019-01-15 and 2019-02-15 side by side.
WITH runs(run, as_of) AS (VALUES ('previous', DATE '2019-01-15'), ('current', DATE '2019-02-15')),
scores AS (SELECT DISTINCT r.run, r.as_of, s.ACCOUNT_NUM, s.default_prob FROM score_runs s JOIN runs r ON s.as_of = r.as_of),
income AS (
  SELECT r.run, d.ACCOUNT_NUM, avg(d.Avg_Bal) AS est_salary
  FROM deposit_balances d JOIN runs r
    ON d.Month_deposit >= date_trunc('month', r.as_of) - INTERVAL 6 MONTH AND d.Month_deposit < date_trunc('month', r.as_of)
  WHERE length(rtrim(d.id_number)) = 13
  GROUP BY ALL),
policy(floor, low, high, very_high) AS (VALUES (20000, 1.5, 0.5, 0.0), (40000, 2.0, 1.0, 0.5), (60000, 2.5, 1.0, 0.5),
  (70000, 3.0, 1.0, 0.5), (80000, 4.0, 1.0, 0.5), (100000, 5.0, 1.0, 0.5)),
limits AS (
  SELECT s.run, s.ACCOUNT_NUM, max_by(CASE
      WHEN isnan(s.default_prob) THEN NULL
      WHEN s.default_prob > 0 AND s.default_prob <= 0.6 THEN i.est_salary * p.low
      WHEN s.default_prob > 0.6 AND s.default_prob <= 0.8 THEN i.est_salary * p.high
      WHEN s.default_prob > 0.8 AND s.default_prob <= 1 THEN i.est_salary * p.very_high END, p.floor) AS credit_limit
  FROM scores s LEFT JOIN income i USING (run, ACCOUNT_NUM) LEFT JOIN policy p ON i.est_salary > p.floor
  GROUP BY ALL),
paired AS (
  SELECT ACCOUNT_NUM, max(credit_limit) FILTER (run = 'previous') AS previous_limit,
         max(credit_limit) FILTER (run = 'current') AS current_limit
  FROM limits GROUP BY ACCOUNT_NUM),
moved AS (
  SELECT *, coalesce(previous_limit, 0) AS before, coalesce(current_limit, 0) AS now,
         CASE WHEN abs(now - before) < 0.01 THEN 0.0::DOUBLE ELSE now - before END AS limit_change
  FROM paired)
SELECT ACCOUNT_NUM, previous_limit, current_limit, limit_change,
       CASE WHEN before <= 0 AND now > 0 THEN 'new' WHEN before > 0 AND now <= 0 THEN 'withdrawn'
            WHEN before > 0 AND now > 0 AND limit_change > 0 THEN 'increased'
            WHEN before > 0 AND now > 0 AND limit_change < 0 THEN 'decreased' ELSE 'unchanged' END AS change
FROM moved
