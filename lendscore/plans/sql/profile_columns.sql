-- Position, name, type and non-null count of every column of the extract.
SELECT 0::INTEGER AS position, 'ACCOUNT_NUM' AS column_name, 'string' AS data_type, count(ACCOUNT_NUM)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 1::INTEGER AS position, 'ID_NUMBER' AS column_name, 'string' AS data_type, count(ID_NUMBER)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 2::INTEGER AS position, 'BankingGroup' AS column_name, 'string' AS data_type, count(BankingGroup)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 3::INTEGER AS position, 'ProductType' AS column_name, 'string' AS data_type, count(ProductType)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 4::INTEGER AS position, 'ADDRESS_TYPE' AS column_name, 'string' AS data_type, count(ADDRESS_TYPE)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 5::INTEGER AS position, 'gender' AS column_name, 'string' AS data_type, count(gender)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 6::INTEGER AS position, 'EB_CUS_NATIONALITY' AS column_name, 'string' AS data_type, count(EB_CUS_NATIONALITY)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 7::INTEGER AS position, 'relationship' AS column_name, 'double' AS data_type, count(relationship)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 8::INTEGER AS position, 'accountOpAge' AS column_name, 'double' AS data_type, count(accountOpAge)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 9::INTEGER AS position, 'nowAge' AS column_name, 'double' AS data_type, count(nowAge)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 10::INTEGER AS position, 'Avg_Bal_Month5' AS column_name, 'double' AS data_type, count(Avg_Bal_Month5)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 11::INTEGER AS position, 'CURRENT_ACCT' AS column_name, 'int' AS data_type, count(CURRENT_ACCT)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 12::INTEGER AS position, 'SAVING_ACCT' AS column_name, 'int' AS data_type, count(SAVING_ACCT)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 13::INTEGER AS position, 'avg_deposit_bal' AS column_name, 'double' AS data_type, count(avg_deposit_bal)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 14::INTEGER AS position, 'SMS_FACILITY' AS column_name, 'int' AS data_type, count(SMS_FACILITY)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 15::INTEGER AS position, 'NO_OF_LOANS' AS column_name, 'int' AS data_type, count(NO_OF_LOANS)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 16::INTEGER AS position, 'INACTIVE_CR_CARD' AS column_name, 'int' AS data_type, count(INACTIVE_CR_CARD)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 17::INTEGER AS position, 'ACTIVE_CR_CARD' AS column_name, 'int' AS data_type, count(ACTIVE_CR_CARD)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 18::INTEGER AS position, 'INTERNET_BANKING' AS column_name, 'int' AS data_type, count(INTERNET_BANKING)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 19::INTEGER AS position, 'NO_OF_POLICIES' AS column_name, 'int' AS data_type, count(NO_OF_POLICIES)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 20::INTEGER AS position, 'CR_CARD_CUST_LIMIT' AS column_name, 'double' AS data_type, count(CR_CARD_CUST_LIMIT)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 21::INTEGER AS position, 'sm_debit' AS column_name, 'double' AS data_type, count(sm_debit)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 22::INTEGER AS position, 'dailyATM_amt' AS column_name, 'double' AS data_type, count(dailyATM_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 23::INTEGER AS position, 'weeklyATM_amt' AS column_name, 'double' AS data_type, count(weeklyATM_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 24::INTEGER AS position, 'monthlyATM_amt' AS column_name, 'double' AS data_type, count(monthlyATM_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 25::INTEGER AS position, 'weeklyPOS' AS column_name, 'double' AS data_type, count(weeklyPOS)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 26::INTEGER AS position, 'weeklyUBP_amt' AS column_name, 'double' AS data_type, count(weeklyUBP_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 27::INTEGER AS position, 'monthlyUBP_amt' AS column_name, 'double' AS data_type, count(monthlyUBP_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 28::INTEGER AS position, 'weeklyUBP' AS column_name, 'double' AS data_type, count(weeklyUBP)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 29::INTEGER AS position, 'weeklyCCBLP_amt' AS column_name, 'double' AS data_type, count(weeklyCCBLP_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 30::INTEGER AS position, 'monthlyCCBLP' AS column_name, 'double' AS data_type, count(monthlyCCBLP)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 31::INTEGER AS position, 'dailyFT_out_amt' AS column_name, 'double' AS data_type, count(dailyFT_out_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 32::INTEGER AS position, 'weeklyFT_out_amt' AS column_name, 'double' AS data_type, count(weeklyFT_out_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 33::INTEGER AS position, 'monthlyFT_out_amt' AS column_name, 'double' AS data_type, count(monthlyFT_out_amt)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
UNION ALL SELECT 34::INTEGER AS position, 'weeklyFT_out' AS column_name, 'double' AS data_type, count(weeklyFT_out)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM customer_features
