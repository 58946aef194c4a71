-- Every account prepared with the training rows' levels and min-max statistics.
WITH train AS (SELECT l.defaulter, c.ACCOUNT_NUM, c.ID_NUMBER, c.BankingGroup, c.ProductType, c.ADDRESS_TYPE, c.gender, c.relationship, c.accountOpAge, c.nowAge, c.Avg_Bal_Month5, c.CURRENT_ACCT, c.SAVING_ACCT, c.avg_deposit_bal, c.SMS_FACILITY, c.NO_OF_LOANS, c.INACTIVE_CR_CARD, c.ACTIVE_CR_CARD, c.INTERNET_BANKING, c.NO_OF_POLICIES, c.CR_CARD_CUST_LIMIT, c.sm_debit, c.dailyATM_amt, c.weeklyATM_amt, c.monthlyATM_amt, c.weeklyPOS, c.weeklyUBP_amt, c.monthlyUBP_amt, c.weeklyUBP, c.weeklyCCBLP_amt, c.monthlyCCBLP, c.dailyFT_out_amt, c.weeklyFT_out_amt, c.monthlyFT_out_amt, c.weeklyFT_out
FROM customer_features c
JOIN (SELECT replace(cnic, '-', '') AS cnic,
       max(ag) AS worst_aging,
       CASE WHEN max(ag) > 0 THEN 'Yes' ELSE 'No' END AS defaulter
FROM card_portfolio
WHERE cnic IS NOT NULL
GROUP BY 1
) l ON c.ID_NUMBER = l.cnic),
train_filled AS (SELECT coalesce(relationship::DOUBLE, 0.0) AS relationship,
       coalesce(accountOpAge::DOUBLE, 0.0) AS accountOpAge,
       coalesce(nowAge::DOUBLE, 0.0) AS nowAge,
       coalesce(Avg_Bal_Month5::DOUBLE, 0.0) AS Avg_Bal_Month5,
       coalesce(CURRENT_ACCT::DOUBLE, 0.0) AS CURRENT_ACCT,
       coalesce(SAVING_ACCT::DOUBLE, 0.0) AS SAVING_ACCT,
       coalesce(avg_deposit_bal::DOUBLE, 0.0) AS avg_deposit_bal,
       coalesce(SMS_FACILITY::DOUBLE, 0.0) AS SMS_FACILITY,
       coalesce(NO_OF_LOANS::DOUBLE, 0.0) AS NO_OF_LOANS,
       coalesce(INACTIVE_CR_CARD::DOUBLE, 0.0) AS INACTIVE_CR_CARD,
       coalesce(ACTIVE_CR_CARD::DOUBLE, 0.0) AS ACTIVE_CR_CARD,
       coalesce(INTERNET_BANKING::DOUBLE, 0.0) AS INTERNET_BANKING,
       coalesce(NO_OF_POLICIES::DOUBLE, 0.0) AS NO_OF_POLICIES,
       coalesce(CR_CARD_CUST_LIMIT::DOUBLE, 0.0) AS CR_CARD_CUST_LIMIT,
       coalesce(sm_debit::DOUBLE, 0.0) AS sm_debit,
       coalesce(dailyATM_amt::DOUBLE, 0.0) AS dailyATM_amt,
       coalesce(weeklyATM_amt::DOUBLE, 0.0) AS weeklyATM_amt,
       coalesce(monthlyATM_amt::DOUBLE, 0.0) AS monthlyATM_amt,
       coalesce(weeklyPOS::DOUBLE, 0.0) AS weeklyPOS,
       coalesce(weeklyUBP_amt::DOUBLE, 0.0) AS weeklyUBP_amt,
       coalesce(monthlyUBP_amt::DOUBLE, 0.0) AS monthlyUBP_amt,
       coalesce(weeklyUBP::DOUBLE, 0.0) AS weeklyUBP,
       coalesce(weeklyCCBLP_amt::DOUBLE, 0.0) AS weeklyCCBLP_amt,
       coalesce(monthlyCCBLP::DOUBLE, 0.0) AS monthlyCCBLP,
       coalesce(dailyFT_out_amt::DOUBLE, 0.0) AS dailyFT_out_amt,
       coalesce(weeklyFT_out_amt::DOUBLE, 0.0) AS weeklyFT_out_amt,
       coalesce(monthlyFT_out_amt::DOUBLE, 0.0) AS monthlyFT_out_amt,
       coalesce(weeklyFT_out::DOUBLE, 0.0) AS weeklyFT_out,
       (CASE WHEN BankingGroup = 'Conventional' THEN 1 ELSE 0 END)::DOUBLE AS BankingGroup_Conventional,
       (CASE WHEN BankingGroup = 'IBG' THEN 1 ELSE 0 END)::DOUBLE AS BankingGroup_IBG,
       (CASE WHEN ProductType = 'C' THEN 1 ELSE 0 END)::DOUBLE AS ProductType_C,
       (CASE WHEN ProductType = 'R' THEN 1 ELSE 0 END)::DOUBLE AS ProductType_R,
       (CASE WHEN ProductType = 'S' THEN 1 ELSE 0 END)::DOUBLE AS ProductType_S,
       (CASE WHEN ADDRESS_TYPE = 'OFFICE' THEN 1 ELSE 0 END)::DOUBLE AS ADDRESS_TYPE_OFFICE,
       (CASE WHEN ADDRESS_TYPE = 'PERMANENT' THEN 1 ELSE 0 END)::DOUBLE AS ADDRESS_TYPE_PERMANENT,
       (CASE WHEN ADDRESS_TYPE = 'RESIDENCE' THEN 1 ELSE 0 END)::DOUBLE AS ADDRESS_TYPE_RESIDENCE,
       (CASE WHEN ADDRESS_TYPE = 'TEMPORARY' THEN 1 ELSE 0 END)::DOUBLE AS ADDRESS_TYPE_TEMPORARY,
       (CASE WHEN gender = 'F' THEN 1 ELSE 0 END)::DOUBLE AS gender_F,
       (CASE WHEN gender = 'M' THEN 1 ELSE 0 END)::DOUBLE AS gender_M
FROM train),
stats AS (SELECT min(relationship) AS lo_relationship, max(relationship) AS hi_relationship,
       min(accountOpAge) AS lo_accountOpAge, max(accountOpAge) AS hi_accountOpAge,
       min(nowAge) AS lo_nowAge, max(nowAge) AS hi_nowAge,
       min(Avg_Bal_Month5) AS lo_Avg_Bal_Month5, max(Avg_Bal_Month5) AS hi_Avg_Bal_Month5,
       min(CURRENT_ACCT) AS lo_CURRENT_ACCT, max(CURRENT_ACCT) AS hi_CURRENT_ACCT,
       min(SAVING_ACCT) AS lo_SAVING_ACCT, max(SAVING_ACCT) AS hi_SAVING_ACCT,
       min(avg_deposit_bal) AS lo_avg_deposit_bal, max(avg_deposit_bal) AS hi_avg_deposit_bal,
       min(SMS_FACILITY) AS lo_SMS_FACILITY, max(SMS_FACILITY) AS hi_SMS_FACILITY,
       min(NO_OF_LOANS) AS lo_NO_OF_LOANS, max(NO_OF_LOANS) AS hi_NO_OF_LOANS,
       min(INACTIVE_CR_CARD) AS lo_INACTIVE_CR_CARD, max(INACTIVE_CR_CARD) AS hi_INACTIVE_CR_CARD,
       min(ACTIVE_CR_CARD) AS lo_ACTIVE_CR_CARD, max(ACTIVE_CR_CARD) AS hi_ACTIVE_CR_CARD,
       min(INTERNET_BANKING) AS lo_INTERNET_BANKING, max(INTERNET_BANKING) AS hi_INTERNET_BANKING,
       min(NO_OF_POLICIES) AS lo_NO_OF_POLICIES, max(NO_OF_POLICIES) AS hi_NO_OF_POLICIES,
       min(CR_CARD_CUST_LIMIT) AS lo_CR_CARD_CUST_LIMIT, max(CR_CARD_CUST_LIMIT) AS hi_CR_CARD_CUST_LIMIT,
       min(sm_debit) AS lo_sm_debit, max(sm_debit) AS hi_sm_debit,
       min(dailyATM_amt) AS lo_dailyATM_amt, max(dailyATM_amt) AS hi_dailyATM_amt,
       min(weeklyATM_amt) AS lo_weeklyATM_amt, max(weeklyATM_amt) AS hi_weeklyATM_amt,
       min(monthlyATM_amt) AS lo_monthlyATM_amt, max(monthlyATM_amt) AS hi_monthlyATM_amt,
       min(weeklyPOS) AS lo_weeklyPOS, max(weeklyPOS) AS hi_weeklyPOS,
       min(weeklyUBP_amt) AS lo_weeklyUBP_amt, max(weeklyUBP_amt) AS hi_weeklyUBP_amt,
       min(monthlyUBP_amt) AS lo_monthlyUBP_amt, max(monthlyUBP_amt) AS hi_monthlyUBP_amt,
       min(weeklyUBP) AS lo_weeklyUBP, max(weeklyUBP) AS hi_weeklyUBP,
       min(weeklyCCBLP_amt) AS lo_weeklyCCBLP_amt, max(weeklyCCBLP_amt) AS hi_weeklyCCBLP_amt,
       min(monthlyCCBLP) AS lo_monthlyCCBLP, max(monthlyCCBLP) AS hi_monthlyCCBLP,
       min(dailyFT_out_amt) AS lo_dailyFT_out_amt, max(dailyFT_out_amt) AS hi_dailyFT_out_amt,
       min(weeklyFT_out_amt) AS lo_weeklyFT_out_amt, max(weeklyFT_out_amt) AS hi_weeklyFT_out_amt,
       min(monthlyFT_out_amt) AS lo_monthlyFT_out_amt, max(monthlyFT_out_amt) AS hi_monthlyFT_out_amt,
       min(weeklyFT_out) AS lo_weeklyFT_out, max(weeklyFT_out) AS hi_weeklyFT_out,
       min(BankingGroup_Conventional) AS lo_BankingGroup_Conventional, max(BankingGroup_Conventional) AS hi_BankingGroup_Conventional,
       min(BankingGroup_IBG) AS lo_BankingGroup_IBG, max(BankingGroup_IBG) AS hi_BankingGroup_IBG,
       min(ProductType_C) AS lo_ProductType_C, max(ProductType_C) AS hi_ProductType_C,
       min(ProductType_R) AS lo_ProductType_R, max(ProductType_R) AS hi_ProductType_R,
       min(ProductType_S) AS lo_ProductType_S, max(ProductType_S) AS hi_ProductType_S,
       min(ADDRESS_TYPE_OFFICE) AS lo_ADDRESS_TYPE_OFFICE, max(ADDRESS_TYPE_OFFICE) AS hi_ADDRESS_TYPE_OFFICE,
       min(ADDRESS_TYPE_PERMANENT) AS lo_ADDRESS_TYPE_PERMANENT, max(ADDRESS_TYPE_PERMANENT) AS hi_ADDRESS_TYPE_PERMANENT,
       min(ADDRESS_TYPE_RESIDENCE) AS lo_ADDRESS_TYPE_RESIDENCE, max(ADDRESS_TYPE_RESIDENCE) AS hi_ADDRESS_TYPE_RESIDENCE,
       min(ADDRESS_TYPE_TEMPORARY) AS lo_ADDRESS_TYPE_TEMPORARY, max(ADDRESS_TYPE_TEMPORARY) AS hi_ADDRESS_TYPE_TEMPORARY,
       min(gender_F) AS lo_gender_F, max(gender_F) AS hi_gender_F,
       min(gender_M) AS lo_gender_M, max(gender_M) AS hi_gender_M
FROM train_filled),
f AS (SELECT ACCOUNT_NUM, ID_NUMBER, coalesce(relationship::DOUBLE, 0.0) AS relationship,
       coalesce(accountOpAge::DOUBLE, 0.0) AS accountOpAge,
       coalesce(nowAge::DOUBLE, 0.0) AS nowAge,
       coalesce(Avg_Bal_Month5::DOUBLE, 0.0) AS Avg_Bal_Month5,
       coalesce(CURRENT_ACCT::DOUBLE, 0.0) AS CURRENT_ACCT,
       coalesce(SAVING_ACCT::DOUBLE, 0.0) AS SAVING_ACCT,
       coalesce(avg_deposit_bal::DOUBLE, 0.0) AS avg_deposit_bal,
       coalesce(SMS_FACILITY::DOUBLE, 0.0) AS SMS_FACILITY,
       coalesce(NO_OF_LOANS::DOUBLE, 0.0) AS NO_OF_LOANS,
       coalesce(INACTIVE_CR_CARD::DOUBLE, 0.0) AS INACTIVE_CR_CARD,
       coalesce(ACTIVE_CR_CARD::DOUBLE, 0.0) AS ACTIVE_CR_CARD,
       coalesce(INTERNET_BANKING::DOUBLE, 0.0) AS INTERNET_BANKING,
       coalesce(NO_OF_POLICIES::DOUBLE, 0.0) AS NO_OF_POLICIES,
       coalesce(CR_CARD_CUST_LIMIT::DOUBLE, 0.0) AS CR_CARD_CUST_LIMIT,
       coalesce(sm_debit::DOUBLE, 0.0) AS sm_debit,
       coalesce(dailyATM_amt::DOUBLE, 0.0) AS dailyATM_amt,
       coalesce(weeklyATM_amt::DOUBLE, 0.0) AS weeklyATM_amt,
       coalesce(monthlyATM_amt::DOUBLE, 0.0) AS monthlyATM_amt,
       coalesce(weeklyPOS::DOUBLE, 0.0) AS weeklyPOS,
       coalesce(weeklyUBP_amt::DOUBLE, 0.0) AS weeklyUBP_amt,
       coalesce(monthlyUBP_amt::DOUBLE, 0.0) AS monthlyUBP_amt,
       coalesce(weeklyUBP::DOUBLE, 0.0) AS weeklyUBP,
       coalesce(weeklyCCBLP_amt::DOUBLE, 0.0) AS weeklyCCBLP_amt,
       coalesce(monthlyCCBLP::DOUBLE, 0.0) AS monthlyCCBLP,
       coalesce(dailyFT_out_amt::DOUBLE, 0.0) AS dailyFT_out_amt,
       coalesce(weeklyFT_out_amt::DOUBLE, 0.0) AS weeklyFT_out_amt,
       coalesce(monthlyFT_out_amt::DOUBLE, 0.0) AS monthlyFT_out_amt,
       coalesce(weeklyFT_out::DOUBLE, 0.0) AS weeklyFT_out,
       (CASE WHEN BankingGroup = 'Conventional' THEN 1 ELSE 0 END)::DOUBLE AS BankingGroup_Conventional,
       (CASE WHEN BankingGroup = 'IBG' THEN 1 ELSE 0 END)::DOUBLE AS BankingGroup_IBG,
       (CASE WHEN ProductType = 'C' THEN 1 ELSE 0 END)::DOUBLE AS ProductType_C,
       (CASE WHEN ProductType = 'R' THEN 1 ELSE 0 END)::DOUBLE AS ProductType_R,
       (CASE WHEN ProductType = 'S' THEN 1 ELSE 0 END)::DOUBLE AS ProductType_S,
       (CASE WHEN ADDRESS_TYPE = 'OFFICE' THEN 1 ELSE 0 END)::DOUBLE AS ADDRESS_TYPE_OFFICE,
       (CASE WHEN ADDRESS_TYPE = 'PERMANENT' THEN 1 ELSE 0 END)::DOUBLE AS ADDRESS_TYPE_PERMANENT,
       (CASE WHEN ADDRESS_TYPE = 'RESIDENCE' THEN 1 ELSE 0 END)::DOUBLE AS ADDRESS_TYPE_RESIDENCE,
       (CASE WHEN ADDRESS_TYPE = 'TEMPORARY' THEN 1 ELSE 0 END)::DOUBLE AS ADDRESS_TYPE_TEMPORARY,
       (CASE WHEN gender = 'F' THEN 1 ELSE 0 END)::DOUBLE AS gender_F,
       (CASE WHEN gender = 'M' THEN 1 ELSE 0 END)::DOUBLE AS gender_M
FROM customer_features)
SELECT f.ACCOUNT_NUM, f.ID_NUMBER,
       CASE WHEN s.hi_relationship = s.lo_relationship THEN 0.0 ELSE (f.relationship - s.lo_relationship) / (s.hi_relationship - s.lo_relationship) END AS relationship,
       CASE WHEN s.hi_accountOpAge = s.lo_accountOpAge THEN 0.0 ELSE (f.accountOpAge - s.lo_accountOpAge) / (s.hi_accountOpAge - s.lo_accountOpAge) END AS accountOpAge,
       CASE WHEN s.hi_nowAge = s.lo_nowAge THEN 0.0 ELSE (f.nowAge - s.lo_nowAge) / (s.hi_nowAge - s.lo_nowAge) END AS nowAge,
       CASE WHEN s.hi_Avg_Bal_Month5 = s.lo_Avg_Bal_Month5 THEN 0.0 ELSE (f.Avg_Bal_Month5 - s.lo_Avg_Bal_Month5) / (s.hi_Avg_Bal_Month5 - s.lo_Avg_Bal_Month5) END AS Avg_Bal_Month5,
       CASE WHEN s.hi_CURRENT_ACCT = s.lo_CURRENT_ACCT THEN 0.0 ELSE (f.CURRENT_ACCT - s.lo_CURRENT_ACCT) / (s.hi_CURRENT_ACCT - s.lo_CURRENT_ACCT) END AS CURRENT_ACCT,
       CASE WHEN s.hi_SAVING_ACCT = s.lo_SAVING_ACCT THEN 0.0 ELSE (f.SAVING_ACCT - s.lo_SAVING_ACCT) / (s.hi_SAVING_ACCT - s.lo_SAVING_ACCT) END AS SAVING_ACCT,
       CASE WHEN s.hi_avg_deposit_bal = s.lo_avg_deposit_bal THEN 0.0 ELSE (f.avg_deposit_bal - s.lo_avg_deposit_bal) / (s.hi_avg_deposit_bal - s.lo_avg_deposit_bal) END AS avg_deposit_bal,
       CASE WHEN s.hi_SMS_FACILITY = s.lo_SMS_FACILITY THEN 0.0 ELSE (f.SMS_FACILITY - s.lo_SMS_FACILITY) / (s.hi_SMS_FACILITY - s.lo_SMS_FACILITY) END AS SMS_FACILITY,
       CASE WHEN s.hi_NO_OF_LOANS = s.lo_NO_OF_LOANS THEN 0.0 ELSE (f.NO_OF_LOANS - s.lo_NO_OF_LOANS) / (s.hi_NO_OF_LOANS - s.lo_NO_OF_LOANS) END AS NO_OF_LOANS,
       CASE WHEN s.hi_INACTIVE_CR_CARD = s.lo_INACTIVE_CR_CARD THEN 0.0 ELSE (f.INACTIVE_CR_CARD - s.lo_INACTIVE_CR_CARD) / (s.hi_INACTIVE_CR_CARD - s.lo_INACTIVE_CR_CARD) END AS INACTIVE_CR_CARD,
       CASE WHEN s.hi_ACTIVE_CR_CARD = s.lo_ACTIVE_CR_CARD THEN 0.0 ELSE (f.ACTIVE_CR_CARD - s.lo_ACTIVE_CR_CARD) / (s.hi_ACTIVE_CR_CARD - s.lo_ACTIVE_CR_CARD) END AS ACTIVE_CR_CARD,
       CASE WHEN s.hi_INTERNET_BANKING = s.lo_INTERNET_BANKING THEN 0.0 ELSE (f.INTERNET_BANKING - s.lo_INTERNET_BANKING) / (s.hi_INTERNET_BANKING - s.lo_INTERNET_BANKING) END AS INTERNET_BANKING,
       CASE WHEN s.hi_NO_OF_POLICIES = s.lo_NO_OF_POLICIES THEN 0.0 ELSE (f.NO_OF_POLICIES - s.lo_NO_OF_POLICIES) / (s.hi_NO_OF_POLICIES - s.lo_NO_OF_POLICIES) END AS NO_OF_POLICIES,
       CASE WHEN s.hi_CR_CARD_CUST_LIMIT = s.lo_CR_CARD_CUST_LIMIT THEN 0.0 ELSE (f.CR_CARD_CUST_LIMIT - s.lo_CR_CARD_CUST_LIMIT) / (s.hi_CR_CARD_CUST_LIMIT - s.lo_CR_CARD_CUST_LIMIT) END AS CR_CARD_CUST_LIMIT,
       CASE WHEN s.hi_sm_debit = s.lo_sm_debit THEN 0.0 ELSE (f.sm_debit - s.lo_sm_debit) / (s.hi_sm_debit - s.lo_sm_debit) END AS sm_debit,
       CASE WHEN s.hi_dailyATM_amt = s.lo_dailyATM_amt THEN 0.0 ELSE (f.dailyATM_amt - s.lo_dailyATM_amt) / (s.hi_dailyATM_amt - s.lo_dailyATM_amt) END AS dailyATM_amt,
       CASE WHEN s.hi_weeklyATM_amt = s.lo_weeklyATM_amt THEN 0.0 ELSE (f.weeklyATM_amt - s.lo_weeklyATM_amt) / (s.hi_weeklyATM_amt - s.lo_weeklyATM_amt) END AS weeklyATM_amt,
       CASE WHEN s.hi_monthlyATM_amt = s.lo_monthlyATM_amt THEN 0.0 ELSE (f.monthlyATM_amt - s.lo_monthlyATM_amt) / (s.hi_monthlyATM_amt - s.lo_monthlyATM_amt) END AS monthlyATM_amt,
       CASE WHEN s.hi_weeklyPOS = s.lo_weeklyPOS THEN 0.0 ELSE (f.weeklyPOS - s.lo_weeklyPOS) / (s.hi_weeklyPOS - s.lo_weeklyPOS) END AS weeklyPOS,
       CASE WHEN s.hi_weeklyUBP_amt = s.lo_weeklyUBP_amt THEN 0.0 ELSE (f.weeklyUBP_amt - s.lo_weeklyUBP_amt) / (s.hi_weeklyUBP_amt - s.lo_weeklyUBP_amt) END AS weeklyUBP_amt,
       CASE WHEN s.hi_monthlyUBP_amt = s.lo_monthlyUBP_amt THEN 0.0 ELSE (f.monthlyUBP_amt - s.lo_monthlyUBP_amt) / (s.hi_monthlyUBP_amt - s.lo_monthlyUBP_amt) END AS monthlyUBP_amt,
       CASE WHEN s.hi_weeklyUBP = s.lo_weeklyUBP THEN 0.0 ELSE (f.weeklyUBP - s.lo_weeklyUBP) / (s.hi_weeklyUBP - s.lo_weeklyUBP) END AS weeklyUBP,
       CASE WHEN s.hi_weeklyCCBLP_amt = s.lo_weeklyCCBLP_amt THEN 0.0 ELSE (f.weeklyCCBLP_amt - s.lo_weeklyCCBLP_amt) / (s.hi_weeklyCCBLP_amt - s.lo_weeklyCCBLP_amt) END AS weeklyCCBLP_amt,
       CASE WHEN s.hi_monthlyCCBLP = s.lo_monthlyCCBLP THEN 0.0 ELSE (f.monthlyCCBLP - s.lo_monthlyCCBLP) / (s.hi_monthlyCCBLP - s.lo_monthlyCCBLP) END AS monthlyCCBLP,
       CASE WHEN s.hi_dailyFT_out_amt = s.lo_dailyFT_out_amt THEN 0.0 ELSE (f.dailyFT_out_amt - s.lo_dailyFT_out_amt) / (s.hi_dailyFT_out_amt - s.lo_dailyFT_out_amt) END AS dailyFT_out_amt,
       CASE WHEN s.hi_weeklyFT_out_amt = s.lo_weeklyFT_out_amt THEN 0.0 ELSE (f.weeklyFT_out_amt - s.lo_weeklyFT_out_amt) / (s.hi_weeklyFT_out_amt - s.lo_weeklyFT_out_amt) END AS weeklyFT_out_amt,
       CASE WHEN s.hi_monthlyFT_out_amt = s.lo_monthlyFT_out_amt THEN 0.0 ELSE (f.monthlyFT_out_amt - s.lo_monthlyFT_out_amt) / (s.hi_monthlyFT_out_amt - s.lo_monthlyFT_out_amt) END AS monthlyFT_out_amt,
       CASE WHEN s.hi_weeklyFT_out = s.lo_weeklyFT_out THEN 0.0 ELSE (f.weeklyFT_out - s.lo_weeklyFT_out) / (s.hi_weeklyFT_out - s.lo_weeklyFT_out) END AS weeklyFT_out,
       CASE WHEN s.hi_BankingGroup_Conventional = s.lo_BankingGroup_Conventional THEN 0.0 ELSE (f.BankingGroup_Conventional - s.lo_BankingGroup_Conventional) / (s.hi_BankingGroup_Conventional - s.lo_BankingGroup_Conventional) END AS BankingGroup_Conventional,
       CASE WHEN s.hi_BankingGroup_IBG = s.lo_BankingGroup_IBG THEN 0.0 ELSE (f.BankingGroup_IBG - s.lo_BankingGroup_IBG) / (s.hi_BankingGroup_IBG - s.lo_BankingGroup_IBG) END AS BankingGroup_IBG,
       CASE WHEN s.hi_ProductType_C = s.lo_ProductType_C THEN 0.0 ELSE (f.ProductType_C - s.lo_ProductType_C) / (s.hi_ProductType_C - s.lo_ProductType_C) END AS ProductType_C,
       CASE WHEN s.hi_ProductType_R = s.lo_ProductType_R THEN 0.0 ELSE (f.ProductType_R - s.lo_ProductType_R) / (s.hi_ProductType_R - s.lo_ProductType_R) END AS ProductType_R,
       CASE WHEN s.hi_ProductType_S = s.lo_ProductType_S THEN 0.0 ELSE (f.ProductType_S - s.lo_ProductType_S) / (s.hi_ProductType_S - s.lo_ProductType_S) END AS ProductType_S,
       CASE WHEN s.hi_ADDRESS_TYPE_OFFICE = s.lo_ADDRESS_TYPE_OFFICE THEN 0.0 ELSE (f.ADDRESS_TYPE_OFFICE - s.lo_ADDRESS_TYPE_OFFICE) / (s.hi_ADDRESS_TYPE_OFFICE - s.lo_ADDRESS_TYPE_OFFICE) END AS ADDRESS_TYPE_OFFICE,
       CASE WHEN s.hi_ADDRESS_TYPE_PERMANENT = s.lo_ADDRESS_TYPE_PERMANENT THEN 0.0 ELSE (f.ADDRESS_TYPE_PERMANENT - s.lo_ADDRESS_TYPE_PERMANENT) / (s.hi_ADDRESS_TYPE_PERMANENT - s.lo_ADDRESS_TYPE_PERMANENT) END AS ADDRESS_TYPE_PERMANENT,
       CASE WHEN s.hi_ADDRESS_TYPE_RESIDENCE = s.lo_ADDRESS_TYPE_RESIDENCE THEN 0.0 ELSE (f.ADDRESS_TYPE_RESIDENCE - s.lo_ADDRESS_TYPE_RESIDENCE) / (s.hi_ADDRESS_TYPE_RESIDENCE - s.lo_ADDRESS_TYPE_RESIDENCE) END AS ADDRESS_TYPE_RESIDENCE,
       CASE WHEN s.hi_ADDRESS_TYPE_TEMPORARY = s.lo_ADDRESS_TYPE_TEMPORARY THEN 0.0 ELSE (f.ADDRESS_TYPE_TEMPORARY - s.lo_ADDRESS_TYPE_TEMPORARY) / (s.hi_ADDRESS_TYPE_TEMPORARY - s.lo_ADDRESS_TYPE_TEMPORARY) END AS ADDRESS_TYPE_TEMPORARY,
       CASE WHEN s.hi_gender_F = s.lo_gender_F THEN 0.0 ELSE (f.gender_F - s.lo_gender_F) / (s.hi_gender_F - s.lo_gender_F) END AS gender_F,
       CASE WHEN s.hi_gender_M = s.lo_gender_M THEN 0.0 ELSE (f.gender_M - s.lo_gender_M) / (s.hi_gender_M - s.lo_gender_M) END AS gender_M
FROM f, stats s
