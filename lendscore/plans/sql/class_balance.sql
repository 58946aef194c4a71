-- Rows and percentage share of each default class in the training rows.
WITH t AS (SELECT l.defaulter, c.ACCOUNT_NUM, c.ID_NUMBER, c.BankingGroup, c.ProductType, c.ADDRESS_TYPE, c.gender, c.relationship, c.accountOpAge, c.nowAge, c.Avg_Bal_Month5, c.CURRENT_ACCT, c.SAVING_ACCT, c.avg_deposit_bal, c.SMS_FACILITY, c.NO_OF_LOANS, c.INACTIVE_CR_CARD, c.ACTIVE_CR_CARD, c.INTERNET_BANKING, c.NO_OF_POLICIES, c.CR_CARD_CUST_LIMIT, c.sm_debit, c.dailyATM_amt, c.weeklyATM_amt, c.monthlyATM_amt, c.weeklyPOS, c.weeklyUBP_amt, c.monthlyUBP_amt, c.weeklyUBP, c.weeklyCCBLP_amt, c.monthlyCCBLP, c.dailyFT_out_amt, c.weeklyFT_out_amt, c.monthlyFT_out_amt, c.weeklyFT_out
FROM customer_features c
JOIN (SELECT replace(cnic, '-', '') AS cnic,
       max(ag) AS worst_aging,
       CASE WHEN max(ag) > 0 THEN 'Yes' ELSE 'No' END AS defaulter
FROM card_portfolio
WHERE cnic IS NOT NULL
GROUP BY 1
) l ON c.ID_NUMBER = l.cnic)
SELECT defaulter, count(*)::BIGINT AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM t GROUP BY defaulter
