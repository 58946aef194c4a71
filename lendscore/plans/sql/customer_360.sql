-- Profile, balance and channel features combined per distinct deposit account.
WITH prof AS (
WITH m AS (
  SELECT replace(ID_NUMBER, '-', '') AS pid, *,
         row_number() OVER (PARTITION BY replace(ID_NUMBER, '-', '')
                            ORDER BY updated_at DESC, cif_id DESC) AS rn
  FROM customer_master),
p AS (
  SELECT pid AS ID_NUMBER,
         datediff('day', date_of_birth, DATE '2019-02-15') / 365.25 AS nowAge,
         datediff('day', relationship_start, DATE '2019-02-15') / 365.25 AS relationship,
         CASE WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'M'
              WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'F' END AS gender,
         BankingGroup, ADDRESS_TYPE
  FROM m WHERE rn = 1),
h AS (
  SELECT replace(ID_NUMBER, '-', '') AS pid, product, upper(trim(status)) AS st
  FROM product_holdings
  WHERE opened_on <= DATE '2019-02-15' AND upper(trim(status)) <> 'CLOSED'),
c AS (
  SELECT pid,
         count(*) FILTER (WHERE product = 'CURRENT_ACCT') AS CURRENT_ACCT,
         count(*) FILTER (WHERE product = 'SAVING_ACCT') AS SAVING_ACCT,
         count(*) FILTER (WHERE product = 'LOAN') AS NO_OF_LOANS,
         count(*) FILTER (WHERE product = 'POLICY') AS NO_OF_POLICIES,
         count(*) FILTER (WHERE product = 'CREDIT_CARD' AND st = 'ACTIVE') AS ACTIVE_CR_CARD,
         count(*) FILTER (WHERE product = 'CREDIT_CARD' AND st = 'INACTIVE') AS INACTIVE_CR_CARD,
         CASE WHEN count(*) FILTER (WHERE product = 'SMS_FACILITY') > 0 THEN 1 ELSE 0 END AS SMS_FACILITY,
         CASE WHEN count(*) FILTER (WHERE product = 'INTERNET_BANKING') > 0 THEN 1 ELSE 0 END AS INTERNET_BANKING
  FROM h GROUP BY pid)
SELECT p.ID_NUMBER, p.nowAge, p.relationship, p.gender, p.BankingGroup, p.ADDRESS_TYPE,
       coalesce(c.CURRENT_ACCT, 0)::INTEGER AS CURRENT_ACCT,
       coalesce(c.SAVING_ACCT, 0)::INTEGER AS SAVING_ACCT,
       coalesce(c.NO_OF_LOANS, 0)::INTEGER AS NO_OF_LOANS,
       coalesce(c.NO_OF_POLICIES, 0)::INTEGER AS NO_OF_POLICIES,
       coalesce(c.ACTIVE_CR_CARD, 0)::INTEGER AS ACTIVE_CR_CARD,
       coalesce(c.INACTIVE_CR_CARD, 0)::INTEGER AS INACTIVE_CR_CARD,
       coalesce(c.SMS_FACILITY, 0)::INTEGER AS SMS_FACILITY,
       coalesce(c.INTERNET_BANKING, 0)::INTEGER AS INTERNET_BANKING
FROM p LEFT JOIN c ON p.ID_NUMBER = c.pid
), bal AS (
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
), txn AS (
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
), acct AS (SELECT DISTINCT ACCOUNT_NUM, ID_NUMBER FROM customer_features)
SELECT a.ACCOUNT_NUM, a.ID_NUMBER, p.nowAge, p.relationship, p.gender, p.BankingGroup, p.ADDRESS_TYPE,
       p.CURRENT_ACCT, p.SAVING_ACCT, p.NO_OF_LOANS, p.NO_OF_POLICIES, p.ACTIVE_CR_CARD,
       p.INACTIVE_CR_CARD, p.SMS_FACILITY, p.INTERNET_BANKING,
       b.Avg_Bal_Month1, b.Avg_Bal_Month2, b.Avg_Bal_Month3, b.Avg_Bal_Month4, b.Avg_Bal_Month5,
       b.avg_deposit_bal,
       t.dailyATM_amt, t.weeklyATM_amt, t.monthlyATM_amt, t.weeklyPOS, t.weeklyUBP_amt,
       t.monthlyUBP_amt, t.weeklyUBP, t.weeklyCCBLP_amt, t.monthlyCCBLP, t.dailyFT_out_amt,
       t.weeklyFT_out_amt, t.monthlyFT_out_amt, t.weeklyFT_out
FROM acct a
LEFT JOIN prof p ON replace(a.ID_NUMBER, '-', '') = p.ID_NUMBER
LEFT JOIN bal b ON a.ACCOUNT_NUM = b.ACCOUNT_NUM
LEFT JOIN txn t ON a.ACCOUNT_NUM = t.ACCOUNT_NUM
