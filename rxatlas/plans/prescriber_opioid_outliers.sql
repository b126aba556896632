-- Prescribers whose opioid share of claims is at least three sample standard deviations above
-- their specialty's mean share (claims through the name-and-flag catalogue).
WITH drugs AS (SELECT drug_name, opioid_drug_flag FROM drug GROUP BY 1, 2),
split AS (
    SELECT p1.npi, p2.specialty_description,
           sum(p1.total_claim_count) AS ttl_claims,
           sum(CASE WHEN d.opioid_drug_flag = 'Y' THEN p1.total_claim_count ELSE 0 END) AS opioid_ttl_claims
    FROM prescription p1 JOIN prescriber p2 ON p2.npi = p1.npi JOIN drugs d ON d.drug_name = p1.drug_name
    GROUP BY 1, 2
    HAVING sum(p1.total_claim_count) > 0
), per AS (
    SELECT *, opioid_ttl_claims::DOUBLE / ttl_claims AS opioid_share FROM split
), stats AS (
    SELECT specialty_description AS spec, count(*) AS specialty_prescribers,
           sum(opioid_ttl_claims)::DOUBLE / sum(ttl_claims) AS specialty_share,
           avg(opioid_share) AS specialty_mean_share, stddev_samp(opioid_share) AS specialty_std_share
    FROM per GROUP BY 1
)
SELECT npi, specialty_description, CAST(ttl_claims AS BIGINT) AS ttl_claims,
       CAST(opioid_ttl_claims AS BIGINT) AS opioid_ttl_claims, opioid_share, specialty_prescribers,
       specialty_share, specialty_mean_share, specialty_std_share,
       (opioid_share - specialty_mean_share) / specialty_std_share AS z_score
FROM per JOIN stats ON per.specialty_description IS NOT DISTINCT FROM stats.spec
WHERE specialty_std_share > 0 AND (opioid_share - specialty_mean_share) / specialty_std_share >= 3
