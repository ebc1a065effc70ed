SELECT * FROM submissions
WHERE id IS NOT NULL AND label BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY submission, id ORDER BY pos DESC) = 1
