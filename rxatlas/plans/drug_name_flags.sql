-- One catalogue row per brand name and opioid flag, with the least generic name.
SELECT drug_name, opioid_drug_flag, min(generic_name) AS generic FROM drug GROUP BY 1, 2
