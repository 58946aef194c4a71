-- Per person at 2019-02-15: age, tenure, demographics and open-product counts.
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
