-- Service lines where the focal hospital is in the top five, as a share.
WITH top5 AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY service_line ORDER BY percent_cases DESC) AS rk
        FROM peer_service WHERE percent_cases IS NOT NULL)
    WHERE rk <= 5
)
SELECT n, total, CAST(n AS DOUBLE) / nullif(total, 0) * 100.0 AS percent
FROM (
    SELECT (SELECT count(*) FROM top5 WHERE contains(hospital, 'RIVERBEND_MEDICAL')) AS n,
        (SELECT count(DISTINCT service_line) FROM peer_service WHERE percent_cases IS NOT NULL) AS total
)
