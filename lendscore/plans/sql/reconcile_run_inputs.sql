-- Input rows that the run of 2019-02-15 would lose or count twice.
WITH recent AS (
  SELECT * FROM deposit_balances WHERE Month_deposit >= DATE '2018-08-01' AND Month_deposit < DATE '2019-02-01'),
months AS (SELECT ACCOUNT_NUM, date_trunc('month', Month_deposit) AS m, count(*) AS n FROM recent GROUP BY ALL),
incomes AS (
  SELECT ACCOUNT_NUM FROM recent WHERE length(rtrim(id_number)) = 13 GROUP BY ACCOUNT_NUM HAVING avg(Avg_Bal) IS NOT NULL),
flags(source, issue, affected) AS (
  SELECT 'card_portfolio', 'no id', cnic IS NULL FROM card_portfolio
  UNION ALL SELECT 'card_portfolio', 'unknown holder', cnic IS NOT NULL
    AND replace(cnic, '-', '') NOT IN (SELECT ID_NUMBER FROM customer_features WHERE ID_NUMBER IS NOT NULL) FROM card_portfolio
  UNION ALL SELECT 'customer_features', 'malformed id', NOT coalesce(regexp_full_match(ID_NUMBER, '[0-9]{13}'), FALSE)
    FROM customer_features
  UNION ALL SELECT 'customer_features', 'no income', ACCOUNT_NUM NOT IN (SELECT ACCOUNT_NUM FROM incomes) FROM customer_features
  UNION ALL SELECT 'deposit_balances', 'invalid id', coalesce(length(rtrim(id_number)), 0) <> 13 FROM recent
  UNION ALL SELECT 'deposit_balances', 'no balance', Avg_Bal IS NULL FROM recent
  UNION ALL SELECT 'deposit_balances', 'unknown account', ACCOUNT_NUM NOT IN (SELECT ACCOUNT_NUM FROM customer_features) FROM recent
  UNION ALL SELECT 'deposit_balances', 'repeated month', n > 1
    FROM recent r JOIN months m ON r.ACCOUNT_NUM = m.ACCOUNT_NUM AND date_trunc('month', r.Month_deposit) = m.m)
SELECT source, issue, count(*) AS checked, count(*) FILTER (affected) AS affected,
       count(*) FILTER (affected) / count(*) AS share
FROM flags GROUP BY source, issue
