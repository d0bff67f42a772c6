-- Distinct transactions per customer and calendar month, through card and account.
SELECT a.customer_id, year(t.date)::INT AS year, month(t.date)::INT AS month,
       count(DISTINCT t.transaction_id) AS transaction_count
FROM card_transactions t JOIN bank_cards bc ON t.bank_card_id = bc.card_id
JOIN accounts a ON bc.account_id = a.account_id
JOIN customers c ON a.customer_id = c.customer_id
GROUP BY 1, 2, 3
