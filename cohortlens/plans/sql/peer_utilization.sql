-- Peer hospitals ranked by percent of cases.
SELECT hospital, percent_cases, contains(hospital, 'RIVERBEND_MEDICAL') AS is_focal,
    CAST(row_number() OVER (ORDER BY percent_cases DESC NULLS LAST, hospital ASC) AS INTEGER) AS rank,
    (SELECT CASE WHEN count(percent_cases) = count(*) THEN avg(percent_cases) END FROM peer_totals) AS mean_percent
FROM peer_totals
