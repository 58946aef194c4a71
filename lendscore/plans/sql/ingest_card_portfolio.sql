-- The portfolio read back from the monthly workbooks equals the table.
SELECT * FROM card_portfolio
