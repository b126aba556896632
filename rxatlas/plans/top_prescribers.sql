-- The ten Tennessee prescribers with the most opioid claims (a row is opioid if any catalogue row of its name is).
WITH names AS (SELECT DISTINCT drug_name FROM drug WHERE opioid_drug_flag = 'Y'),
per AS (
    SELECT p.npi, sum(p.total_claim_count) AS claims
    FROM prescription p WHERE p.drug_name IN (SELECT drug_name FROM names) GROUP BY 1
), ranked AS (
    SELECT r.npi, r.nppes_provider_last_org_name, r.nppes_provider_first_name, r.specialty_description,
           CAST(per.claims AS BIGINT) AS opioid_claims,
           row_number() OVER (ORDER BY per.claims DESC, r.npi) AS rnk
    FROM per JOIN prescriber r ON r.npi = per.npi
    WHERE r.nppes_provider_state = 'TN' AND per.claims > 0
)
SELECT CAST(rnk AS INTEGER) AS rank, npi, nppes_provider_last_org_name, nppes_provider_first_name, specialty_description, opioid_claims
FROM ranked WHERE rnk <= 10
