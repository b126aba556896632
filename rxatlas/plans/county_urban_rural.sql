-- Tennessee counties (not STATEWIDE) labelled urban when any statistical area lists them.
SELECT fc.fipscounty, fc.county,
       CASE WHEN count(DISTINCT c.cbsa) > 0 THEN 'urban' ELSE 'rural' END AS county_type,
       CAST(count(DISTINCT c.cbsa) AS BIGINT) AS cbsa_count
FROM fips_county fc LEFT JOIN cbsa c ON c.fipscounty = fc.fipscounty
WHERE fc.state = 'TN' AND fc.county <> 'STATEWIDE'
GROUP BY fc.fipscounty, fc.county
