-- The columns at positions 3, 18 and 26 of the card portfolio.
SELECT cnic, ag, mth_basic_salary FROM card_portfolio
