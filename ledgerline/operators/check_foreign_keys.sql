-- Non-NULL references matching no parent id.
SELECT DISTINCT 'customers' AS table_name, customer_id AS row_id, 'city_id' AS column_name, 'foreign_key' AS rule FROM customers WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
UNION SELECT 'branches', branch_id, 'city_id', 'foreign_key' FROM branches WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
UNION SELECT 'employees', employee_id, 'branch_id', 'foreign_key' FROM employees WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
UNION SELECT 'accounts', account_id, 'customer_id', 'foreign_key' FROM accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION SELECT 'bank_cards', card_id, 'account_id', 'foreign_key' FROM bank_cards WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION SELECT 'card_transactions', transaction_id, 'transaction_type_id', 'foreign_key' FROM card_transactions WHERE transaction_type_id IS NOT NULL AND transaction_type_id NOT IN (SELECT transaction_type_id FROM transaction_types WHERE transaction_type_id IS NOT NULL)
UNION SELECT 'card_transactions', transaction_id, 'bank_card_id', 'foreign_key' FROM card_transactions WHERE bank_card_id IS NOT NULL AND bank_card_id NOT IN (SELECT card_id FROM bank_cards WHERE card_id IS NOT NULL)
UNION SELECT 'card_transactions', transaction_id, 'counterpart_id', 'foreign_key' FROM card_transactions WHERE counterpart_id IS NOT NULL AND counterpart_id NOT IN (SELECT counterpart_id FROM counterparts WHERE counterpart_id IS NOT NULL)
UNION SELECT 'feedback', feedback_id, 'customer_id', 'foreign_key' FROM feedback WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION SELECT 'feedback', feedback_id, 'employee_id', 'foreign_key' FROM feedback WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
UNION SELECT 'service_requests', request_id, 'customer_id', 'foreign_key' FROM service_requests WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION SELECT 'service_requests', request_id, 'branch_id', 'foreign_key' FROM service_requests WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
UNION SELECT 'service_requests', request_id, 'employee_id', 'foreign_key' FROM service_requests WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
