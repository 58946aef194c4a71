-- Fixed ordinal codes of three categoricals; other values give null.
SELECT ACCOUNT_NUM,
       (CASE BankingGroup WHEN 'Conventional' THEN 1 WHEN 'IBG' THEN 2 END)::INTEGER AS BankingGroupMapped,
       (CASE ProductType WHEN 'C' THEN 1 WHEN 'S' THEN 2 WHEN 'R' THEN 3 WHEN 'O' THEN 4 END)::INTEGER AS ProductTypeMapped,
       (CASE ADDRESS_TYPE WHEN 'RESIDENCE' THEN 1 WHEN 'OFFICE' THEN 2 WHEN 'PERMANENT' THEN 3
                          WHEN 'TEMPORARY' THEN 4 END)::INTEGER AS AddressTypeMapped
FROM customer_features
