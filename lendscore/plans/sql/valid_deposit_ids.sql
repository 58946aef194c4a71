-- Deposit rows whose holder id has 13 characters once trailing blanks are ignored.
SELECT ACCOUNT_NUM, id_number, Month_deposit, Avg_Bal, load_ts
FROM deposit_balances WHERE length(rtrim(id_number)) = 13
