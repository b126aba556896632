-- Row, missing and present counts and Spark type of every county_shapes column (NaN counts as missing).
WITH n AS (SELECT count(*) AS rows FROM county_shapes),
c AS (
    SELECT 1 AS ord, 'geoid' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE geoid IS NULL) AS nulls FROM county_shapes
    UNION ALL SELECT 2, 'statefp', 'string', count(*) FILTER (WHERE statefp IS NULL) FROM county_shapes
    UNION ALL SELECT 3, 'countyfp', 'string', count(*) FILTER (WHERE countyfp IS NULL) FROM county_shapes
    UNION ALL SELECT 4, 'name', 'string', count(*) FILTER (WHERE name IS NULL) FROM county_shapes
    UNION ALL SELECT 5, 'namelsad', 'string', count(*) FILTER (WHERE namelsad IS NULL) FROM county_shapes
    UNION ALL SELECT 6, 'name_upper', 'string', count(*) FILTER (WHERE name_upper IS NULL) FROM county_shapes
    UNION ALL SELECT 7, 'pop_2019', 'bigint', count(*) FILTER (WHERE pop_2019 IS NULL) FROM county_shapes
    UNION ALL SELECT 8, 'aland', 'bigint', count(*) FILTER (WHERE aland IS NULL) FROM county_shapes
    UNION ALL SELECT 9, 'awater', 'bigint', count(*) FILTER (WHERE awater IS NULL) FROM county_shapes
    UNION ALL SELECT 10, 'geometry', 'array<array<array<array<double>>>>', count(*) FILTER (WHERE geometry IS NULL) FROM county_shapes
    UNION ALL SELECT 11, 'srid', 'int', count(*) FILTER (WHERE srid IS NULL) FROM county_shapes
)
SELECT column_name, data_type, CAST(n.rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
       CAST(n.rows - nulls AS BIGINT) AS non_nulls
FROM c, n
