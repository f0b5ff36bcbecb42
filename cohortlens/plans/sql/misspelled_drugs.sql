-- Charted drug names that are not listed, with the nearest listed names.
WITH
listed AS (
    SELECT DISTINCT lower(trim(med_name)) AS listed_name FROM med_classes
),
charted AS (
    SELECT lower(trim(med)) AS charted_name, count(*) AS num_rows, count(DISTINCT encounter_id) AS encounters
    FROM meds GROUP BY 1
),
distances AS (
    SELECT charted_name, listed_name, levenshtein(charted_name, listed_name)::INTEGER AS distance, num_rows, encounters
    FROM charted, listed
    WHERE charted_name NOT IN (SELECT listed_name FROM listed)
)
SELECT * FROM distances
WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY charted_name)
