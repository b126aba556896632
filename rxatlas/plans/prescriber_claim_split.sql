-- Total, opioid and non-opioid claims per prescriber through the name-and-flag catalogue.
WITH drugs AS (SELECT drug_name, opioid_drug_flag FROM drug GROUP BY 1, 2)
SELECT p1.npi, p2.specialty_description,
       CAST(sum(p1.total_claim_count) AS BIGINT) AS ttl_claims,
       CAST(sum(CASE WHEN d.opioid_drug_flag = 'Y' THEN p1.total_claim_count ELSE 0 END) AS BIGINT) AS opioid_ttl_claims,
       CAST(sum(CASE WHEN d.opioid_drug_flag = 'N' THEN p1.total_claim_count ELSE 0 END) AS BIGINT) AS nonopioid_ttl_claims
FROM prescription p1 JOIN prescriber p2 ON p2.npi = p1.npi JOIN drugs d ON d.drug_name = p1.drug_name
GROUP BY 1, 2
