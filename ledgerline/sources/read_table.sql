-- The transactions table as stored, repeats included.
SELECT * FROM card_transactions
