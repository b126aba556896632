-- Prescribers whose ZIP has no county in the populated 47-prefix lookup, with the reason.
WITH ranked AS (
    SELECT zf.zip, rank() OVER (PARTITION BY zf.zip ORDER BY zf.tot_ratio DESC NULLS FIRST) AS rnk
    FROM zip_fips zf JOIN population p ON p.fipscounty = zf.fipscounty
    WHERE zf.fipscounty LIKE '47%'
), kept AS (SELECT DISTINCT zip FROM ranked WHERE rnk = 1)
SELECT p.npi, p.nppes_provider_zip5, p.nppes_provider_state,
       CASE WHEN p.nppes_provider_zip5 IS NULL THEN 'no_zip'
            WHEN p.nppes_provider_zip5 NOT IN (SELECT zip FROM zip_fips) THEN 'unknown_zip'
            ELSE 'outside_lookup' END AS reason
FROM prescriber p
WHERE p.nppes_provider_zip5 IS NULL OR p.nppes_provider_zip5 NOT IN (SELECT zip FROM kept)
