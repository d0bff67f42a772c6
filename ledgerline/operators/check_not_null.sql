-- Required columns holding NULL, one row per distinct violation.
SELECT 'cities' AS table_name, city_id AS row_id, 'city_id' AS column_name, 'not_null' AS rule FROM cities WHERE city_id IS NULL
UNION
SELECT 'cities' AS table_name, city_id AS row_id, 'city_name' AS column_name, 'not_null' AS rule FROM cities WHERE city_name IS NULL
UNION
SELECT 'cities' AS table_name, city_id AS row_id, 'region' AS column_name, 'not_null' AS rule FROM cities WHERE region IS NULL
UNION
SELECT 'cities' AS table_name, city_id AS row_id, 'postal_code' AS column_name, 'not_null' AS rule FROM cities WHERE postal_code IS NULL
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'customer_id' AS column_name, 'not_null' AS rule FROM customers WHERE customer_id IS NULL
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'last_name' AS column_name, 'not_null' AS rule FROM customers WHERE last_name IS NULL
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'first_name' AS column_name, 'not_null' AS rule FROM customers WHERE first_name IS NULL
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'phone_number' AS column_name, 'not_null' AS rule FROM customers WHERE phone_number IS NULL
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'city_id' AS column_name, 'not_null' AS rule FROM customers WHERE city_id IS NULL
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'identification_code_number' AS column_name, 'not_null' AS rule FROM customers WHERE identification_code_number IS NULL
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'passport_number' AS column_name, 'not_null' AS rule FROM customers WHERE passport_number IS NULL
UNION
SELECT 'branches' AS table_name, branch_id AS row_id, 'branch_id' AS column_name, 'not_null' AS rule FROM branches WHERE branch_id IS NULL
UNION
SELECT 'branches' AS table_name, branch_id AS row_id, 'branch_name' AS column_name, 'not_null' AS rule FROM branches WHERE branch_name IS NULL
UNION
SELECT 'branches' AS table_name, branch_id AS row_id, 'city_id' AS column_name, 'not_null' AS rule FROM branches WHERE city_id IS NULL
UNION
SELECT 'branches' AS table_name, branch_id AS row_id, 'address' AS column_name, 'not_null' AS rule FROM branches WHERE address IS NULL
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'employee_id' AS column_name, 'not_null' AS rule FROM employees WHERE employee_id IS NULL
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'last_name' AS column_name, 'not_null' AS rule FROM employees WHERE last_name IS NULL
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'first_name' AS column_name, 'not_null' AS rule FROM employees WHERE first_name IS NULL
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'phone_number' AS column_name, 'not_null' AS rule FROM employees WHERE phone_number IS NULL
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'employee_email' AS column_name, 'not_null' AS rule FROM employees WHERE employee_email IS NULL
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'branch_id' AS column_name, 'not_null' AS rule FROM employees WHERE branch_id IS NULL
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'account_id' AS column_name, 'not_null' AS rule FROM accounts WHERE account_id IS NULL
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'account_status' AS column_name, 'not_null' AS rule FROM accounts WHERE account_status IS NULL
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'balance' AS column_name, 'not_null' AS rule FROM accounts WHERE balance IS NULL
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'date_opened' AS column_name, 'not_null' AS rule FROM accounts WHERE date_opened IS NULL
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'customer_id' AS column_name, 'not_null' AS rule FROM accounts WHERE customer_id IS NULL
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'card_id' AS column_name, 'not_null' AS rule FROM bank_cards WHERE card_id IS NULL
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'expiration_date' AS column_name, 'not_null' AS rule FROM bank_cards WHERE expiration_date IS NULL
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'cvv_code' AS column_name, 'not_null' AS rule FROM bank_cards WHERE cvv_code IS NULL
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'name_on_card' AS column_name, 'not_null' AS rule FROM bank_cards WHERE name_on_card IS NULL
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'account_id' AS column_name, 'not_null' AS rule FROM bank_cards WHERE account_id IS NULL
UNION
SELECT 'transaction_types' AS table_name, transaction_type_id AS row_id, 'transaction_type_id' AS column_name, 'not_null' AS rule FROM transaction_types WHERE transaction_type_id IS NULL
UNION
SELECT 'transaction_types' AS table_name, transaction_type_id AS row_id, 'type_name' AS column_name, 'not_null' AS rule FROM transaction_types WHERE type_name IS NULL
UNION
SELECT 'counterparts' AS table_name, counterpart_id AS row_id, 'counterpart_id' AS column_name, 'not_null' AS rule FROM counterparts WHERE counterpart_id IS NULL
UNION
SELECT 'counterparts' AS table_name, counterpart_id AS row_id, 'counterpart_card_number' AS column_name, 'not_null' AS rule FROM counterparts WHERE counterpart_card_number IS NULL
UNION
SELECT 'card_transactions' AS table_name, transaction_id AS row_id, 'transaction_id' AS column_name, 'not_null' AS rule FROM card_transactions WHERE transaction_id IS NULL
UNION
SELECT 'card_transactions' AS table_name, transaction_id AS row_id, 'transaction_type_id' AS column_name, 'not_null' AS rule FROM card_transactions WHERE transaction_type_id IS NULL
UNION
SELECT 'card_transactions' AS table_name, transaction_id AS row_id, 'bank_card_id' AS column_name, 'not_null' AS rule FROM card_transactions WHERE bank_card_id IS NULL
UNION
SELECT 'card_transactions' AS table_name, transaction_id AS row_id, 'date' AS column_name, 'not_null' AS rule FROM card_transactions WHERE date IS NULL
UNION
SELECT 'card_transactions' AS table_name, transaction_id AS row_id, 'amount' AS column_name, 'not_null' AS rule FROM card_transactions WHERE amount IS NULL
UNION
SELECT 'feedback' AS table_name, feedback_id AS row_id, 'feedback_id' AS column_name, 'not_null' AS rule FROM feedback WHERE feedback_id IS NULL
UNION
SELECT 'feedback' AS table_name, feedback_id AS row_id, 'customer_id' AS column_name, 'not_null' AS rule FROM feedback WHERE customer_id IS NULL
UNION
SELECT 'feedback' AS table_name, feedback_id AS row_id, 'employee_id' AS column_name, 'not_null' AS rule FROM feedback WHERE employee_id IS NULL
UNION
SELECT 'feedback' AS table_name, feedback_id AS row_id, 'rating' AS column_name, 'not_null' AS rule FROM feedback WHERE rating IS NULL
UNION
SELECT 'feedback' AS table_name, feedback_id AS row_id, 'date_submitted' AS column_name, 'not_null' AS rule FROM feedback WHERE date_submitted IS NULL
UNION
SELECT 'service_requests' AS table_name, request_id AS row_id, 'request_id' AS column_name, 'not_null' AS rule FROM service_requests WHERE request_id IS NULL
UNION
SELECT 'service_requests' AS table_name, request_id AS row_id, 'customer_id' AS column_name, 'not_null' AS rule FROM service_requests WHERE customer_id IS NULL
UNION
SELECT 'service_requests' AS table_name, request_id AS row_id, 'date_requested' AS column_name, 'not_null' AS rule FROM service_requests WHERE date_requested IS NULL
UNION
SELECT 'service_requests' AS table_name, request_id AS row_id, 'branch_id' AS column_name, 'not_null' AS rule FROM service_requests WHERE branch_id IS NULL
