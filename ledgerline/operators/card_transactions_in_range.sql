-- Transactions of cards 1 and 55 from 2023-01-01 to 2023-05-01 inclusive.
SELECT DISTINCT * FROM card_transactions
WHERE bank_card_id IN (1, 55) AND date BETWEEN DATE '2023-01-01' AND DATE '2023-05-01'
