-- Peer hospitals ranked by mean days of therapy.
SELECT hospital, duration, contains(hospital, 'RIVERBEND_MEDICAL') AS is_focal,
    CAST(row_number() OVER (ORDER BY duration DESC NULLS LAST, hospital ASC) AS INTEGER) AS rank,
    (SELECT CASE WHEN count(duration) = count(*) THEN avg(duration) END FROM peer_totals) AS mean_duration
FROM peer_totals
