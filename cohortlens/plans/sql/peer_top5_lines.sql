-- Focal hospital rows inside a service line's top five.
WITH top5 AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY service_line ORDER BY percent_cases DESC) AS rk
        FROM peer_service WHERE percent_cases IS NOT NULL)
    WHERE rk <= 5
)
SELECT service_line, hospital, percent_cases,
    CAST(row_number() OVER (ORDER BY percent_cases DESC, service_line ASC, hospital ASC) AS INTEGER) AS position
FROM top5
WHERE contains(hospital, 'RIVERBEND_MEDICAL')
