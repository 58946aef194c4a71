-- Moves of cards between aging buckets from each month to the next.
WITH cards AS (
  SELECT DISTINCT card_num, portfolio_month, coalesce(ag::VARCHAR, 'unknown') AS bucket, coalesce(outstanding_bal, 0) AS owed
  FROM card_portfolio),
moves AS (
  SELECT c.portfolio_month, c.bucket AS from_bucket, coalesce(n.bucket, 'absent') AS to_bucket, c.owed
  FROM cards c LEFT JOIN cards n
    ON n.card_num = c.card_num AND n.portfolio_month = (c.portfolio_month + INTERVAL 1 MONTH)::DATE
  WHERE (c.portfolio_month + INTERVAL 1 MONTH)::DATE IN (SELECT portfolio_month FROM cards)),
counts AS (SELECT portfolio_month, from_bucket, to_bucket, count(*) AS cards, sum(owed) AS balance FROM moves GROUP BY ALL)
SELECT portfolio_month, from_bucket, to_bucket, cards,
       cards / sum(cards) OVER (PARTITION BY portfolio_month, from_bucket) AS card_share, balance,
       balance / nullif(sum(balance) OVER (PARTITION BY portfolio_month, from_bucket), 0) AS balance_share
FROM counts
