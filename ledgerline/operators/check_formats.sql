-- Postal codes, phone prefixes, account-number prefixes and ratings out of format; NULL passes.
SELECT 'cities' AS table_name, city_id AS row_id, 'postal_code' AS column_name, 'format' AS rule FROM cities
WHERE length(rtrim(postal_code)) <> 5
UNION
SELECT 'customers', customer_id, 'phone_number', 'format' FROM customers WHERE NOT starts_with(phone_number, '+380-')
UNION
SELECT 'employees', employee_id, 'phone_number', 'format' FROM employees WHERE NOT starts_with(phone_number, '+380-')
UNION
SELECT 'accounts', account_id, 'account_number', 'format' FROM accounts WHERE NOT starts_with(account_number, 'UA')
UNION
SELECT 'feedback', feedback_id, 'rating', 'format' FROM feedback WHERE rating NOT BETWEEN 1 AND 5
