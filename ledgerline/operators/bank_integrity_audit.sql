-- Every violation of every declared rule: the union of the seven rule checks.
SELECT * FROM ({{check_not_null}})
UNION SELECT * FROM ({{check_types}})
UNION SELECT * FROM ({{check_enums}})
UNION SELECT * FROM ({{check_formats}})
UNION SELECT * FROM ({{check_primary_key}})
UNION SELECT * FROM ({{check_unique}})
UNION SELECT * FROM ({{check_foreign_keys}})
