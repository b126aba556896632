-- Prescription rows naming no known prescriber or no catalogue brand, with the reason.
SELECT p.npi, p.drug_name, p.total_claim_count, p.total_drug_cost,
       CASE WHEN NOT EXISTS (SELECT 1 FROM prescriber r WHERE r.npi = p.npi)
                 AND NOT EXISTS (SELECT 1 FROM drug d WHERE d.drug_name = p.drug_name) THEN 'both'
            WHEN NOT EXISTS (SELECT 1 FROM prescriber r WHERE r.npi = p.npi) THEN 'no_prescriber'
            ELSE 'no_drug' END AS reason
FROM prescription p
WHERE NOT EXISTS (SELECT 1 FROM prescriber r WHERE r.npi = p.npi)
   OR NOT EXISTS (SELECT 1 FROM drug d WHERE d.drug_name = p.drug_name)
