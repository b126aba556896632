-- Latest report per county and year (larger count on equal times); distinct reports counted.
WITH d AS (SELECT DISTINCT fipscounty, year, overdose_deaths, reported_at FROM overdose_deaths),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fipscounty, year ORDER BY reported_at DESC, overdose_deaths DESC) AS rn,
           count(*) OVER (PARTITION BY fipscounty, year) AS n_reports
    FROM d
)
SELECT fipscounty, year, overdose_deaths, reported_at, CAST(n_reports AS BIGINT) AS n_reports FROM ranked WHERE rn = 1
