-- Values outside the declared value lists; exact comparison, NULL passes.
SELECT 'cities' AS table_name, city_id AS row_id, 'region' AS column_name, 'enum' AS rule FROM cities
WHERE region NOT IN ('Vinnytska', 'Volynska', 'Dnipropetrovska', 'Donetska', 'Zhytomyrska', 'Zakarpatska',
  'Zaporizka', 'Ivano-Frankivska', 'Kyivska', 'Kirovohradska', 'Luhanska', 'Lvivska', 'Mykolaivska', 'Odeska',
  'Poltavska', 'Rivnenska', 'Sumska', 'Ternopilska', 'Kharkivska', 'Khersonska', 'Khmelnytska', 'Cherkaska',
  'Chernihivska', 'Chernivetska')
UNION
SELECT 'employees', employee_id, 'speciality', 'enum' FROM employees
WHERE speciality NOT IN ('Customer Consultant', 'Branch Manager', 'Finansial Consultant',
  'Customer Relationship Manager', 'Card Services Specialist', 'Internet Banking Specialist', 'General Analyst')
UNION
SELECT 'accounts', account_id, 'account_status', 'enum' FROM accounts WHERE account_status NOT IN ('Open', 'Closed', 'Frozen')
UNION
SELECT 'accounts', account_id, 'currency', 'enum' FROM accounts WHERE currency NOT IN ('UAH', 'USD', 'EUR')
UNION
SELECT 'bank_cards', card_id, 'card_type', 'enum' FROM bank_cards WHERE card_type NOT IN ('Visa', 'Mastercard')
UNION
SELECT 'service_requests', request_id, 'request_type', 'enum' FROM service_requests
WHERE request_type NOT IN ('Account Inquiry', 'Account Opening', 'Account Closure', 'Card Opening', 'Card Inquiry',
  'Card Replacement', 'Address Change', 'Document Change', 'Account Freeze/Unfreeze', 'Card Freeze/Unfreeze',
  'Change of Contact Information', 'Financial Advice', 'Personal meeting request')
UNION
SELECT 'service_requests', request_id, 'request_status', 'enum' FROM service_requests WHERE request_status NOT IN ('Open', 'Closed')
