-- Each numeric lab result minus the 48-hour running maximum of its test.
WITH
clean AS (
    SELECT encounter_id, lab_ts, lower(trim(lab)) AS lab,
        CASE WHEN regexp_matches(trim(lab_result), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(trim(lab_result) AS DOUBLE) END AS lab_result,
        coalesce(starts_with(trim(lab_result), '<'), false) AS censored_low,
        coalesce(starts_with(trim(lab_result), '>'), false) AS censored_high,
        seq
    FROM labs
)
SELECT encounter_id, lab, lab_ts, seq, lab_result,
    lab_result - max(lab_result) OVER (
        PARTITION BY encounter_id, lab ORDER BY lab_ts
        RANGE BETWEEN INTERVAL 48 HOUR PRECEDING AND CURRENT ROW) AS change
FROM clean
WHERE lab_result IS NOT NULL
