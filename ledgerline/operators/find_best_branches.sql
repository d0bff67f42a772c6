-- Seven branches with the best mean staff rating, to 1 place; ties to the lower branch id.
WITH g AS (
  SELECT b.branch_id, b.branch_name, SUM(f.rating) AS s, COUNT(f.rating) AS n
  FROM feedback f JOIN employees e ON f.employee_id = e.employee_id
  JOIN branches b ON e.branch_id = b.branch_id
  GROUP BY b.branch_id, b.branch_name
), r AS (
  SELECT branch_id, branch_name,
         CAST(CAST(sign(s) * ((2 * abs(s * 10) + n) // (2 * n)) AS DECIMAL(38,0)) / 10 AS DECIMAL(3,1)) AS average_rating
  FROM g WHERE n > 0
)
SELECT * FROM r ORDER BY average_rating DESC, branch_id ASC LIMIT 7
