-- One indicator per category level of the training rows, for every account.
SELECT ACCOUNT_NUM, ID_NUMBER,
       CASE WHEN BankingGroup = 'Conventional' THEN 1 ELSE 0 END::INTEGER AS BankingGroup_Conventional,
       CASE WHEN BankingGroup = 'IBG' THEN 1 ELSE 0 END::INTEGER AS BankingGroup_IBG,
       CASE WHEN ProductType = 'C' THEN 1 ELSE 0 END::INTEGER AS ProductType_C,
       CASE WHEN ProductType = 'R' THEN 1 ELSE 0 END::INTEGER AS ProductType_R,
       CASE WHEN ProductType = 'S' THEN 1 ELSE 0 END::INTEGER AS ProductType_S,
       CASE WHEN ADDRESS_TYPE = 'OFFICE' THEN 1 ELSE 0 END::INTEGER AS ADDRESS_TYPE_OFFICE,
       CASE WHEN ADDRESS_TYPE = 'PERMANENT' THEN 1 ELSE 0 END::INTEGER AS ADDRESS_TYPE_PERMANENT,
       CASE WHEN ADDRESS_TYPE = 'RESIDENCE' THEN 1 ELSE 0 END::INTEGER AS ADDRESS_TYPE_RESIDENCE,
       CASE WHEN ADDRESS_TYPE = 'TEMPORARY' THEN 1 ELSE 0 END::INTEGER AS ADDRESS_TYPE_TEMPORARY,
       CASE WHEN gender = 'F' THEN 1 ELSE 0 END::INTEGER AS gender_F,
       CASE WHEN gender = 'M' THEN 1 ELSE 0 END::INTEGER AS gender_M
FROM customer_features
