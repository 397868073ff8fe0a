WITH finite AS (SELECT event_id, user_id, value AS valor FROM events WHERE isfinite(value)),
limits AS (
    SELECT q3 + 3 * (q3 - q1) AS fence FROM (SELECT {{shared/quartiles}} FROM finite) WHERE q1 <> q3
)
SELECT event_id, user_id, valor AS value, fence
FROM finite JOIN limits ON valor > fence
