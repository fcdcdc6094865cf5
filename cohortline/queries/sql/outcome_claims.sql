-- The claims with a diagnosis of the outcome.
SELECT * FROM medical_claims WHERE dx_code IN ('N87.1', 'D06.9', 'C53.9')
