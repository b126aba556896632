-- Region lookup rows paired with Tennessee counties by trimmed, lower-cased name; unmatched rows on either side.
WITH l AS (SELECT county_name, lower(regexp_replace(county_name, '^\s+|\s+$', '', 'g')) AS k FROM county_region),
r AS (
    SELECT fipscounty, county, lower(regexp_replace(county, '^\s+|\s+$', '', 'g')) AS k
    FROM fips_county WHERE state = 'TN' AND county <> 'STATEWIDE'
)
SELECT l.county_name, r.fipscounty, r.county,
       CASE WHEN l.k IS NOT NULL AND r.k IS NOT NULL THEN 'matched'
            WHEN l.k IS NOT NULL THEN 'lookup_only' ELSE 'county_only' END AS match
FROM l FULL OUTER JOIN r ON l.k = r.k
