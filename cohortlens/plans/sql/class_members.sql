-- Drug names in the iron products class.
SELECT DISTINCT lower(trim(med_name)) AS med_name FROM med_classes WHERE lower(trim(med_class)) IN ('iron products') AND med_name IS NOT NULL
