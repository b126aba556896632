-- Tennessee deaths per year from current reports, with the change on the previous year.
WITH d AS (SELECT DISTINCT fipscounty, year, overdose_deaths, reported_at FROM overdose_deaths),
cur AS (
    SELECT fipscounty, year, overdose_deaths FROM (
        SELECT *, row_number() OVER (PARTITION BY fipscounty, year ORDER BY reported_at DESC, overdose_deaths DESC) AS rn
        FROM d) s
    WHERE rn = 1
), yearly AS (
    SELECT c.year, CAST(sum(c.overdose_deaths) AS BIGINT) AS deaths
    FROM cur c JOIN fips_county fc ON fc.fipscounty = c.fipscounty
    WHERE fc.state = 'TN' AND c.year BETWEEN 2015 AND 2018
    GROUP BY c.year
)
SELECT y.year, y.deaths, y.deaths - p.deaths AS change,
       CASE WHEN p.deaths IS NULL OR p.deaths = 0 THEN NULL
            ELSE sign(y.deaths - p.deaths) * ((2 * abs(y.deaths - p.deaths)::HUGEINT * 100 * 100 + p.deaths) // (2 * p.deaths))::DOUBLE / 100
       END AS pct_change
FROM yearly y LEFT JOIN yearly p ON p.year = y.year - 1
