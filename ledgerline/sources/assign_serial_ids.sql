-- Counterpart dump lines that are neither blank nor header lines, numbered in line_id order
-- after the largest existing counterpart id.
WITH lines AS (
  SELECT line_id FROM dump_lines
  WHERE file_name = 'Transaction_counterparts.sql' AND trim(line) <> ''
    AND NOT regexp_matches(line, '^\s*insert\s+into\s+\w+\s*\([^)]*\)\s*values\s*$', 'i'))
SELECT line_id, (SELECT max(counterpart_id) FROM counterparts) + row_number() OVER (ORDER BY line_id)
       AS assigned_id
FROM lines
