-- Rows read, kept and quarantined per extract.
SELECT 'patients' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (encounter_id IS NULL OR trim(encounter_id) = '')) AS rows_written,
    count(*) FILTER (WHERE encounter_id IS NULL OR trim(encounter_id) = '') AS rows_quarantined
FROM patients
UNION ALL
SELECT 'demographics' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (encounter_id IS NULL OR trim(encounter_id) = '')) AS rows_written,
    count(*) FILTER (WHERE encounter_id IS NULL OR trim(encounter_id) = '') AS rows_quarantined
FROM demographics
UNION ALL
SELECT 'meds' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (encounter_id IS NULL OR trim(encounter_id) = '' OR med_ts IS NULL)) AS rows_written,
    count(*) FILTER (WHERE encounter_id IS NULL OR trim(encounter_id) = '' OR med_ts IS NULL) AS rows_quarantined
FROM meds
UNION ALL
SELECT 'vitals' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (encounter_id IS NULL OR trim(encounter_id) = '' OR vital_ts IS NULL)) AS rows_written,
    count(*) FILTER (WHERE encounter_id IS NULL OR trim(encounter_id) = '' OR vital_ts IS NULL) AS rows_quarantined
FROM vitals
UNION ALL
SELECT 'labs' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (encounter_id IS NULL OR trim(encounter_id) = '' OR lab_ts IS NULL)) AS rows_written,
    count(*) FILTER (WHERE encounter_id IS NULL OR trim(encounter_id) = '' OR lab_ts IS NULL) AS rows_quarantined
FROM labs
UNION ALL
SELECT 'body_measures' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (encounter_id IS NULL OR trim(encounter_id) = '' OR measure_ts IS NULL)) AS rows_written,
    count(*) FILTER (WHERE encounter_id IS NULL OR trim(encounter_id) = '' OR measure_ts IS NULL) AS rows_quarantined
FROM body_measures
UNION ALL
SELECT 'blood' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (encounter_id IS NULL OR trim(encounter_id) = '' OR blood_ts IS NULL)) AS rows_written,
    count(*) FILTER (WHERE encounter_id IS NULL OR trim(encounter_id) = '' OR blood_ts IS NULL) AS rows_quarantined
FROM blood
UNION ALL
SELECT 'vent' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (encounter_id IS NULL OR trim(encounter_id) = '' OR vent_ts IS NULL)) AS rows_written,
    count(*) FILTER (WHERE encounter_id IS NULL OR trim(encounter_id) = '' OR vent_ts IS NULL) AS rows_quarantined
FROM vent
UNION ALL
SELECT 'annotations' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (fin IS NULL OR trim(fin) = '')) AS rows_written,
    count(*) FILTER (WHERE fin IS NULL OR trim(fin) = '') AS rows_quarantined
FROM annotations
UNION ALL
SELECT 'med_classes' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (med_name IS NULL OR trim(med_name) = '')) AS rows_written,
    count(*) FILTER (WHERE med_name IS NULL OR trim(med_name) = '') AS rows_quarantined
FROM med_classes
UNION ALL
SELECT 'peer_totals' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (hospital IS NULL OR trim(hospital) = '')) AS rows_written,
    count(*) FILTER (WHERE hospital IS NULL OR trim(hospital) = '') AS rows_quarantined
FROM peer_totals
UNION ALL
SELECT 'peer_service' AS table_name, count(*) AS rows_read,
    count(*) FILTER (WHERE NOT (hospital IS NULL OR trim(hospital) = '')) AS rows_written,
    count(*) FILTER (WHERE hospital IS NULL OR trim(hospital) = '') AS rows_quarantined
FROM peer_service
