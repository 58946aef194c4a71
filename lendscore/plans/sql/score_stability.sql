-- Population stability index between the runs of 2019-01-15 and 2019-02-15.
WITH scores AS (
  SELECT DISTINCT as_of = DATE '2019-01-15' AS is_base, ACCOUNT_NUM, default_prob FROM score_runs
  WHERE as_of IN (DATE '2019-01-15', DATE '2019-02-15') AND default_prob IS NOT NULL AND NOT isnan(default_prob)),
bins(measure, bin, bin_order, lo, hi) AS (
  VALUES ('tier', 'Very Low Risk', 1, -1e9, 0.2), ('tier', 'Low Risk', 2, 0.2, 0.4), ('tier', 'Medium Risk', 3, 0.4, 0.6),
         ('tier', 'High Risk', 4, 0.6, 0.8), ('tier', 'Very High Risk', 5, 0.8, 1e9)
  UNION ALL
  SELECT 'score', (i / 10.0)::DECIMAL(3, 1)::VARCHAR, i, CASE WHEN i = 1 THEN -1e9 ELSE (i - 1) / 10.0::DOUBLE END,
         CASE WHEN i = 10 THEN 1e9 ELSE i / 10.0::DOUBLE END FROM range(1, 11) r(i)),
counts AS (
  SELECT measure, bin, bin_order::INT AS bin_order, count(*) FILTER (is_base) AS base_count,
         count(*) FILTER (NOT is_base) AS current_count
  FROM bins LEFT JOIN scores ON default_prob > lo::DOUBLE AND default_prob <= hi::DOUBLE GROUP BY ALL),
shares AS (
  SELECT *, base_count / nullif(sum(base_count) OVER (PARTITION BY measure), 0) AS base_share,
         current_count / nullif(sum(current_count) OVER (PARTITION BY measure), 0) AS current_share FROM counts),
parts AS (
  SELECT *, CASE WHEN base_share = 0 THEN 0.0001 ELSE base_share END AS b,
         CASE WHEN current_share = 0 THEN 0.0001 ELSE current_share END AS c, (c - b) * ln(c / b) AS contribution FROM shares)
SELECT measure, bin, bin_order, base_count, current_count, base_share, current_share, contribution,
       sum(contribution) OVER (PARTITION BY measure) AS psi
FROM parts
