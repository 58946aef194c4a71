-- One row per normalized card-holder id with the worst aging and the flag.
SELECT replace(cnic, '-', '') AS cnic,
       max(ag) AS worst_aging,
       CASE WHEN max(ag) > 0 THEN 'Yes' ELSE 'No' END AS defaulter
FROM card_portfolio
WHERE cnic IS NOT NULL
GROUP BY 1
