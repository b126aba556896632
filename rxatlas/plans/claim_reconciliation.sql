-- Claims before and after the exact-name join to the catalogue, and the excess in percent.
WITH b AS (SELECT sum(total_claim_count) AS base_claims FROM prescription),
j AS (SELECT coalesce(sum(p.total_claim_count), 0) AS joined_claims FROM prescription p JOIN drug d ON d.drug_name = p.drug_name),
x AS (SELECT CAST(base_claims AS BIGINT) AS base_claims, CAST(joined_claims AS BIGINT) AS joined_claims FROM b, j)
SELECT base_claims, joined_claims,
       CASE WHEN base_claims IS NULL OR base_claims = 0 THEN NULL
            ELSE sign(joined_claims - base_claims)
                 * ((2 * abs(joined_claims - base_claims)::HUGEINT * 100 * 100 + base_claims) // (2 * base_claims))::DOUBLE / 100
       END AS excess_pct
FROM x
