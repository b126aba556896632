-- Distinct county names of Tennessee, STATEWIDE included.
SELECT DISTINCT county FROM fips_county WHERE state = 'TN'
