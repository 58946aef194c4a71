-- The customer extract read back from tab-separated text equals the table.
SELECT * FROM customer_features
