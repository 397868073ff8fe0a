-- No row when the check of `sales` is skipped.
SELECT q3 + 1.5 * (q3 - q1) AS fence
FROM (SELECT {{shared/quartiles}} FROM sales WHERE valor IS NOT NULL)
WHERE q1 <> q3
