-- Balanced class weights on the training-split rows (person key mod 10 not 0, 1 or 2).
WITH labels AS (
  SELECT replace(cnic, '-', '') AS cnic, CASE WHEN max(ag) > 0 THEN 1 ELSE 0 END AS label
  FROM card_portfolio WHERE cnic IS NOT NULL GROUP BY 1),
rows AS (
  SELECT l.label, c.ID_NUMBER FROM customer_features c JOIN labels l ON c.ID_NUMBER = l.cnic),
train AS (
  SELECT label FROM rows
  WHERE coalesce(TRY_CAST(substring(ID_NUMBER, 1, 12) AS BIGINT) % 10 NOT IN (0, 1, 2), TRUE)),
g AS (SELECT label, count(*) AS n_class FROM train GROUP BY label)
SELECT label::INTEGER AS label, n_class::BIGINT AS n_class,
       (SELECT count(*) FROM train)::DOUBLE / (2.0 * n_class) AS weight
FROM g
