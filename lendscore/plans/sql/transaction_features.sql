-- Channel amount and count per active day, week and month, per account.
WITH t AS (
  SELECT DISTINCT txn_id, ACCOUNT_NUM, txn_code, value_date, amount
  FROM account_txns
  WHERE value_date >= DATE '2018-08-01' AND value_date < DATE '2019-02-01'),
c AS (
  SELECT t.ACCOUNT_NUM, k.channel, t.value_date AS d, coalesce(t.amount, 0.0) AS amt
  FROM t JOIN txn_codes k ON t.txn_code = k.txn_code
  WHERE k.channel IN ('ATM', 'POS', 'UBP', 'CCBLP', 'FT_out')),
g AS (
  SELECT ACCOUNT_NUM, channel, sum(amt) AS amt, count(*)::DOUBLE AS cnt,
         count(DISTINCT d)::DOUBLE AS n_day,
         count(DISTINCT date_trunc('week', d))::DOUBLE AS n_week,
         count(DISTINCT date_trunc('month', d))::DOUBLE AS n_month
  FROM c GROUP BY ACCOUNT_NUM, channel)
SELECT ACCOUNT_NUM,
       max(amt / n_day) FILTER (WHERE channel = 'ATM') AS dailyATM_amt,
       max(amt / n_week) FILTER (WHERE channel = 'ATM') AS weeklyATM_amt,
       max(amt / n_month) FILTER (WHERE channel = 'ATM') AS monthlyATM_amt,
       max(cnt / n_week) FILTER (WHERE channel = 'POS') AS weeklyPOS,
       max(amt / n_week) FILTER (WHERE channel = 'UBP') AS weeklyUBP_amt,
       max(amt / n_month) FILTER (WHERE channel = 'UBP') AS monthlyUBP_amt,
       max(cnt / n_week) FILTER (WHERE channel = 'UBP') AS weeklyUBP,
       max(amt / n_week) FILTER (WHERE channel = 'CCBLP') AS weeklyCCBLP_amt,
       max(cnt / n_month) FILTER (WHERE channel = 'CCBLP') AS monthlyCCBLP,
       max(amt / n_day) FILTER (WHERE channel = 'FT_out') AS dailyFT_out_amt,
       max(amt / n_week) FILTER (WHERE channel = 'FT_out') AS weeklyFT_out_amt,
       max(amt / n_month) FILTER (WHERE channel = 'FT_out') AS monthlyFT_out_amt,
       max(cnt / n_week) FILTER (WHERE channel = 'FT_out') AS weeklyFT_out
FROM g GROUP BY ACCOUNT_NUM
