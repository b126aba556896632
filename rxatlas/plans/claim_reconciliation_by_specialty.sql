-- Claims before and after the catalogue join per prescriber specialty.
WITH b AS (
    SELECT p2.specialty_description, sum(p1.total_claim_count) AS base_claims
    FROM prescription p1 JOIN prescriber p2 ON p2.npi = p1.npi GROUP BY 1
), j AS (
    SELECT p2.specialty_description, sum(p1.total_claim_count) AS joined_claims
    FROM prescription p1 JOIN prescriber p2 ON p2.npi = p1.npi JOIN drug d ON d.drug_name = p1.drug_name GROUP BY 1
), x AS (
    SELECT b.specialty_description, CAST(b.base_claims AS BIGINT) AS base_claims,
           CAST(coalesce(j.joined_claims, 0) AS BIGINT) AS joined_claims
    FROM b LEFT JOIN j ON j.specialty_description IS NOT DISTINCT FROM b.specialty_description
)
SELECT specialty_description, base_claims, joined_claims,
       CASE WHEN base_claims = 0 THEN NULL
            ELSE sign(joined_claims - base_claims)
                 * ((2 * abs(joined_claims - base_claims)::HUGEINT * 100 * 100 + base_claims) // (2 * base_claims))::DOUBLE / 100
       END AS excess_pct
FROM x
