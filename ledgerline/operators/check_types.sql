-- Text longer than its declared length (after trailing spaces) and money out of precision.
SELECT 'cities' AS table_name, city_id AS row_id, 'city_name' AS column_name, 'type' AS rule FROM cities WHERE length(rtrim(city_name)) > 30
UNION
SELECT 'cities' AS table_name, city_id AS row_id, 'region' AS column_name, 'type' AS rule FROM cities WHERE length(rtrim(region)) > 20
UNION
SELECT 'cities' AS table_name, city_id AS row_id, 'postal_code' AS column_name, 'type' AS rule FROM cities WHERE length(rtrim(postal_code)) > 5
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'last_name' AS column_name, 'type' AS rule FROM customers WHERE length(rtrim(last_name)) > 50
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'first_name' AS column_name, 'type' AS rule FROM customers WHERE length(rtrim(first_name)) > 50
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'phone_number' AS column_name, 'type' AS rule FROM customers WHERE length(rtrim(phone_number)) > 17
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'email' AS column_name, 'type' AS rule FROM customers WHERE length(rtrim(email)) > 255
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'address' AS column_name, 'type' AS rule FROM customers WHERE length(rtrim(address)) > 255
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'identification_code_number' AS column_name, 'type' AS rule FROM customers WHERE length(rtrim(identification_code_number)) > 10
UNION
SELECT 'customers' AS table_name, customer_id AS row_id, 'passport_number' AS column_name, 'type' AS rule FROM customers WHERE length(rtrim(passport_number)) > 20
UNION
SELECT 'branches' AS table_name, branch_id AS row_id, 'branch_name' AS column_name, 'type' AS rule FROM branches WHERE length(rtrim(branch_name)) > 100
UNION
SELECT 'branches' AS table_name, branch_id AS row_id, 'address' AS column_name, 'type' AS rule FROM branches WHERE length(rtrim(address)) > 100
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'last_name' AS column_name, 'type' AS rule FROM employees WHERE length(rtrim(last_name)) > 50
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'first_name' AS column_name, 'type' AS rule FROM employees WHERE length(rtrim(first_name)) > 50
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'phone_number' AS column_name, 'type' AS rule FROM employees WHERE length(rtrim(phone_number)) > 17
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'employee_email' AS column_name, 'type' AS rule FROM employees WHERE length(rtrim(employee_email)) > 255
UNION
SELECT 'employees' AS table_name, employee_id AS row_id, 'speciality' AS column_name, 'type' AS rule FROM employees WHERE length(rtrim(speciality)) > 40
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'account_number' AS column_name, 'type' AS rule FROM accounts WHERE length(rtrim(account_number)) > 40
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'account_status' AS column_name, 'type' AS rule FROM accounts WHERE length(rtrim(account_status)) > 7
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'currency' AS column_name, 'type' AS rule FROM accounts WHERE length(rtrim(currency)) > 3
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'card_number' AS column_name, 'type' AS rule FROM bank_cards WHERE length(rtrim(card_number)) > 20
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'card_type' AS column_name, 'type' AS rule FROM bank_cards WHERE length(rtrim(card_type)) > 12
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'cvv_code' AS column_name, 'type' AS rule FROM bank_cards WHERE length(rtrim(cvv_code)) > 4
UNION
SELECT 'bank_cards' AS table_name, card_id AS row_id, 'name_on_card' AS column_name, 'type' AS rule FROM bank_cards WHERE length(rtrim(name_on_card)) > 80
UNION
SELECT 'transaction_types' AS table_name, transaction_type_id AS row_id, 'type_name' AS column_name, 'type' AS rule FROM transaction_types WHERE length(rtrim(type_name)) > 20
UNION
SELECT 'counterparts' AS table_name, counterpart_id AS row_id, 'counterpart_card_number' AS column_name, 'type' AS rule FROM counterparts WHERE length(rtrim(counterpart_card_number)) > 20
UNION
SELECT 'counterparts' AS table_name, counterpart_id AS row_id, 'counterpart_name' AS column_name, 'type' AS rule FROM counterparts WHERE length(rtrim(counterpart_name)) > 255
UNION
SELECT 'service_requests' AS table_name, request_id AS row_id, 'request_type' AS column_name, 'type' AS rule FROM service_requests WHERE length(rtrim(request_type)) > 40
UNION
SELECT 'service_requests' AS table_name, request_id AS row_id, 'request_status' AS column_name, 'type' AS rule FROM service_requests WHERE length(rtrim(request_status)) > 7
UNION
SELECT 'accounts' AS table_name, account_id AS row_id, 'balance' AS column_name, 'type' AS rule FROM accounts WHERE abs(balance) >= 100000000
UNION
SELECT 'card_transactions' AS table_name, transaction_id AS row_id, 'amount' AS column_name, 'type' AS rule FROM card_transactions WHERE abs(amount) >= 100000
