-- Rows repeating a unique column's value held by a row with a lower id; NULLs never collide.
SELECT DISTINCT 'customers' AS table_name, x.customer_id AS row_id, 'phone_number' AS column_name, 'unique' AS rule
FROM customers x WHERE EXISTS (SELECT 1 FROM customers y WHERE y.phone_number = x.phone_number AND y.customer_id < x.customer_id)
UNION
SELECT DISTINCT 'customers', x.customer_id, 'identification_code_number', 'unique'
FROM customers x WHERE EXISTS (SELECT 1 FROM customers y WHERE y.identification_code_number = x.identification_code_number AND y.customer_id < x.customer_id)
UNION
SELECT DISTINCT 'customers', x.customer_id, 'passport_number', 'unique'
FROM customers x WHERE EXISTS (SELECT 1 FROM customers y WHERE y.passport_number = x.passport_number AND y.customer_id < x.customer_id)
UNION
SELECT DISTINCT 'employees', x.employee_id, 'phone_number', 'unique'
FROM employees x WHERE EXISTS (SELECT 1 FROM employees y WHERE y.phone_number = x.phone_number AND y.employee_id < x.employee_id)
UNION
SELECT DISTINCT 'accounts', x.account_id, 'account_number', 'unique'
FROM accounts x WHERE EXISTS (SELECT 1 FROM accounts y WHERE y.account_number = x.account_number AND y.account_id < x.account_id)
UNION
SELECT DISTINCT 'bank_cards', x.card_id, 'card_number', 'unique'
FROM bank_cards x WHERE EXISTS (SELECT 1 FROM bank_cards y WHERE y.card_number = x.card_number AND y.card_id < x.card_id)
