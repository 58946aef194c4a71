-- Numeric columns of the cleaned extract at zero mean and unit population sd.
WITH c AS (
SELECT Defaulter, mth_basic_salary, trunc(Avg_Bal)::BIGINT AS Avg_Bal,
       trunc(Total_Transaction_Amt)::BIGINT AS Total_Transaction_Amt,
       Marital_Status_Code, Category_Code, Gender_Code, age
FROM card_extract
WHERE Defaulter IS NOT NULL AND mth_basic_salary IS NOT NULL AND Avg_Bal IS NOT NULL
  AND Total_Transaction_Amt IS NOT NULL AND Marital_Status_Code IS NOT NULL
  AND Category_Code IS NOT NULL AND Gender_Code IS NOT NULL AND age IS NOT NULL
)
SELECT Defaulter,
       CASE WHEN coalesce(stddev_pop(mth_basic_salary) OVER (), 0) = 0 THEN 0.0 ELSE (mth_basic_salary - avg(mth_basic_salary) OVER ()) / stddev_pop(mth_basic_salary) OVER () END AS mth_basic_salary,
       CASE WHEN coalesce(stddev_pop(Avg_Bal) OVER (), 0) = 0 THEN 0.0 ELSE (Avg_Bal - avg(Avg_Bal) OVER ()) / stddev_pop(Avg_Bal) OVER () END AS Avg_Bal,
       CASE WHEN coalesce(stddev_pop(Total_Transaction_Amt) OVER (), 0) = 0 THEN 0.0 ELSE (Total_Transaction_Amt - avg(Total_Transaction_Amt) OVER ()) / stddev_pop(Total_Transaction_Amt) OVER () END AS Total_Transaction_Amt,
       CASE WHEN coalesce(stddev_pop(Marital_Status_Code) OVER (), 0) = 0 THEN 0.0 ELSE (Marital_Status_Code - avg(Marital_Status_Code) OVER ()) / stddev_pop(Marital_Status_Code) OVER () END AS Marital_Status_Code,
       CASE WHEN coalesce(stddev_pop(Category_Code) OVER (), 0) = 0 THEN 0.0 ELSE (Category_Code - avg(Category_Code) OVER ()) / stddev_pop(Category_Code) OVER () END AS Category_Code,
       CASE WHEN coalesce(stddev_pop(Gender_Code) OVER (), 0) = 0 THEN 0.0 ELSE (Gender_Code - avg(Gender_Code) OVER ()) / stddev_pop(Gender_Code) OVER () END AS Gender_Code,
       CASE WHEN coalesce(stddev_pop(age) OVER (), 0) = 0 THEN 0.0 ELSE (age - avg(age) OVER ()) / stddev_pop(age) OVER () END AS age
FROM c
