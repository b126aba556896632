-- Fill colour and opacity of each county on each metric-year map (six-stop Blues ramp).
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
), panel AS (
    SELECT m.year, m.fipscounty, m.county,
           CAST(m.sum_od_1yr AS DOUBLE) AS sum_od_1yr, CAST(m.sum_od_4yr AS DOUBLE) AS sum_od_4yr,
           round_even(m.od_per10000_1yr * 10000, 0) / 10000 AS od_per10000_1yr,
           round_even(m.od_per10000_4yr * 10000, 0) / 10000 AS od_per10000_4yr,
           round_even(m.perc_deaths_ofstate_1yr * 100 * 10000, 0) / 10000 AS perc_deaths_ofstate_1yr,
           round_even(m.perc_deaths_ofstate_4yr * 100 * 10000, 0) / 10000 AS perc_deaths_ofstate_4yr
    FROM metrics m JOIN county_shapes s ON m.fipscounty = TRY_CAST(s.geoid AS BIGINT)
), slices AS (
    SELECT metric, year, fipscounty, county, value,
           CASE WHEN metric IN ('sum_od_1yr', 'od_per10000_1yr', 'perc_deaths_ofstate_1yr')
                THEN label || ', ' || CAST(year AS VARCHAR) ELSE label END AS caption
    FROM (
        SELECT year, fipscounty, county, 'sum_od_1yr' AS metric, 'Total Overdose Deaths' AS label, sum_od_1yr AS value FROM panel
        UNION ALL SELECT year, fipscounty, county, 'sum_od_4yr', 'Total Overdose Deaths (2015-2018)', sum_od_4yr FROM panel
        UNION ALL SELECT year, fipscounty, county, 'od_per10000_1yr', 'Overdose Deaths Per 10,000', od_per10000_1yr FROM panel
        UNION ALL SELECT year, fipscounty, county, 'od_per10000_4yr', 'Overdose Deaths Per 10,000 (2015-2018)', od_per10000_4yr FROM panel
        UNION ALL SELECT year, fipscounty, county, 'perc_deaths_ofstate_1yr', 'Percent of Statewide Overdose Deaths', perc_deaths_ofstate_1yr FROM panel
        UNION ALL SELECT year, fipscounty, county, 'perc_deaths_ofstate_4yr', 'Percent of Statewide Overdose Deaths (2015-2018)', perc_deaths_ofstate_4yr FROM panel
    ) u
), ranges AS (
    SELECT metric, year, min(value) AS lo, max(value) AS hi FROM slices WHERE value IS NOT NULL GROUP BY 1, 2
), pos AS (
    SELECT s.metric, s.year, s.fipscounty, s.value, r.lo, r.hi,
           (s.value - r.lo) / nullif(r.hi - r.lo, 0) * 5 AS t
    FROM slices s LEFT JOIN ranges r ON r.metric = s.metric AND r.year = s.year
), seg AS (
    SELECT *, CAST(least(greatest(floor(t), 0), 4) AS INTEGER) AS i FROM pos
), rgb AS (
    SELECT *, [[239, 243, 255], [198, 219, 239], [158, 202, 225], [107, 174, 214], [49, 130, 189], [8, 81, 156]] AS stops FROM seg
)
SELECT metric, year, fipscounty, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN value = 0 THEN '#9b9b9b'
            WHEN hi = lo THEN '#eff3ff'
            ELSE printf('#%02x%02x%02x',
                CAST(floor(stops[i + 1][1] + (stops[i + 2][1] - stops[i + 1][1]) * (t - i) + 0.5) AS INTEGER),
                CAST(floor(stops[i + 1][2] + (stops[i + 2][2] - stops[i + 1][2]) * (t - i) + 0.5) AS INTEGER),
                CAST(floor(stops[i + 1][3] + (stops[i + 2][3] - stops[i + 1][3]) * (t - i) + 0.5) AS INTEGER))
       END AS fill,
       CASE WHEN value IS NULL THEN NULL WHEN value = 0 THEN 0.25 ELSE 0.75 END AS opacity
FROM rgb
