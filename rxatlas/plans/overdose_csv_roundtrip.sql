-- The overdose metrics with a row id from 0 in county and year order, as read back from the CSV export.
WITH d AS (SELECT DISTINCT fipscounty, year, overdose_deaths, reported_at FROM overdose_deaths),
cur AS (
    SELECT fipscounty, year, overdose_deaths FROM (
        SELECT *, row_number() OVER (PARTITION BY fipscounty, year ORDER BY reported_at DESC, overdose_deaths DESC) AS rn
        FROM d) s
    WHERE rn = 1
), rows AS (
    SELECT c.fipscounty, fc.county, c.year, p.population AS pop_census, c.overdose_deaths AS sum_od_1yr
    FROM cur c JOIN fips_county fc ON fc.fipscounty = c.fipscounty JOIN population p ON p.fipscounty = c.fipscounty
    WHERE fc.state = 'TN' AND c.year BETWEEN 2015 AND 2018
), m AS (
    SELECT *,
           sum(sum_od_1yr) OVER (PARTITION BY fipscounty) AS sum_od_4yr,
           count(*) OVER (PARTITION BY fipscounty) AS n_years,
           sum(sum_od_1yr) OVER (PARTITION BY year) AS sum_od_state_1yr,
           sum(sum_od_1yr) OVER () AS sum_od_state_4yr
    FROM rows
), metrics AS (
SELECT CAST(fipscounty AS BIGINT) AS fipscounty, county, year, pop_census, sum_od_1yr,
           CAST(sum_od_4yr AS BIGINT) AS sum_od_4yr,
           sum_od_1yr::DOUBLE / nullif(pop_census, 0) * 10000 AS od_per10000_1yr,
           sum_od_4yr::DOUBLE / nullif(pop_census, 0) * 10000 AS od_per10000_4yr,
           sum_od_1yr::DOUBLE / nullif(sum_od_state_1yr, 0) AS perc_deaths_ofstate_1yr,
           sum_od_4yr::DOUBLE / nullif(sum_od_state_4yr, 0) AS perc_deaths_ofstate_4yr,
           CAST(sum_od_state_1yr AS BIGINT) AS sum_od_state_1yr,
           CAST(sum_od_state_4yr AS BIGINT) AS sum_od_state_4yr,
           sum_od_4yr::DOUBLE / n_years AS avg_od_county_4yr
    FROM m
)
SELECT CAST(row_number() OVER (ORDER BY fipscounty, year) - 1 AS BIGINT) AS row_id, * FROM metrics
