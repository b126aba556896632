-- Dense ids in npi order for every prescriber, starting at 1.
SELECT CAST(row_number() OVER (ORDER BY npi) AS BIGINT) AS id, npi FROM prescriber
