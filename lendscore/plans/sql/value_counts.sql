-- Rows per distinct nationality code, most frequent first.
SELECT EB_CUS_NATIONALITY::VARCHAR AS value, count(*)::BIGINT AS n
FROM customer_features WHERE EB_CUS_NATIONALITY IS NOT NULL
GROUP BY 1 ORDER BY n DESC, value
