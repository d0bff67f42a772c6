-- Ids occurring in more than one row.
SELECT 'cities' AS table_name, city_id AS row_id, 'city_id' AS column_name, 'primary_key' AS rule FROM cities WHERE city_id IS NOT NULL GROUP BY city_id HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', customer_id, 'customer_id', 'primary_key' FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'branches', branch_id, 'branch_id', 'primary_key' FROM branches WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING COUNT(*) > 1
UNION ALL SELECT 'employees', employee_id, 'employee_id', 'primary_key' FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING COUNT(*) > 1
UNION ALL SELECT 'accounts', account_id, 'account_id', 'primary_key' FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
UNION ALL SELECT 'bank_cards', card_id, 'card_id', 'primary_key' FROM bank_cards WHERE card_id IS NOT NULL GROUP BY card_id HAVING COUNT(*) > 1
UNION ALL SELECT 'transaction_types', transaction_type_id, 'transaction_type_id', 'primary_key' FROM transaction_types WHERE transaction_type_id IS NOT NULL GROUP BY transaction_type_id HAVING COUNT(*) > 1
UNION ALL SELECT 'counterparts', counterpart_id, 'counterpart_id', 'primary_key' FROM counterparts WHERE counterpart_id IS NOT NULL GROUP BY counterpart_id HAVING COUNT(*) > 1
UNION ALL SELECT 'card_transactions', transaction_id, 'transaction_id', 'primary_key' FROM card_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
UNION ALL SELECT 'feedback', feedback_id, 'feedback_id', 'primary_key' FROM feedback WHERE feedback_id IS NOT NULL GROUP BY feedback_id HAVING COUNT(*) > 1
UNION ALL SELECT 'service_requests', request_id, 'request_id', 'primary_key' FROM service_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING COUNT(*) > 1
