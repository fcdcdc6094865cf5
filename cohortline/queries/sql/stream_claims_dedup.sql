SELECT DISTINCT * EXCLUDE (received_date) FROM medical_claims
