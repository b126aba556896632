-- Exact summary statistics of the four numeric prescription measures over every row.
WITH long AS (
    SELECT 0 AS ord, 'total_claim_count' AS column_name, CAST(total_claim_count AS DOUBLE) AS value FROM prescription
    UNION ALL SELECT 1, 'total_day_supply', CAST(total_day_supply AS DOUBLE) FROM prescription
    UNION ALL SELECT 2, 'total_drug_cost', CAST(total_drug_cost AS DOUBLE) FROM prescription
    UNION ALL SELECT 3, 'bene_count', CAST(bene_count AS DOUBLE) FROM prescription
)
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY column_name, ord
