-- Snapshot rows with a month per card account.
SELECT ACCOUNT_NUM, count(portfolio_month)::BIGINT AS months FROM card_portfolio GROUP BY ACCOUNT_NUM
