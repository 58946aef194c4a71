-- The exploration extract without ids and raw codes, amounts truncated, complete rows only.
SELECT Defaulter, mth_basic_salary, trunc(Avg_Bal)::BIGINT AS Avg_Bal,
       trunc(Total_Transaction_Amt)::BIGINT AS Total_Transaction_Amt,
       Marital_Status_Code, Category_Code, Gender_Code, age
FROM card_extract
WHERE Defaulter IS NOT NULL AND mth_basic_salary IS NOT NULL AND Avg_Bal IS NOT NULL
  AND Total_Transaction_Amt IS NOT NULL AND Marital_Status_Code IS NOT NULL
  AND Category_Code IS NOT NULL AND Gender_Code IS NOT NULL AND age IS NOT NULL
