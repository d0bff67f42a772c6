-- The distinct transaction rows, unchanged.
SELECT DISTINCT * FROM card_transactions
