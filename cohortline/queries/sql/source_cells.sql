-- Every cell of the eight source tables, as text.
SELECT 'member_demographics' AS table_name, column_name = 'member_id' AS is_key, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM member_demographics)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'enrollment', column_name = 'enroll_id', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM enrollment)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'provider', column_name = 'provider_id', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM provider)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'medical_claims', column_name = 'claim_id', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM medical_claims)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'pharmacy_claims', column_name = 'pharmacy_claim_id', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM pharmacy_claims)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'vaccine_registry', column_name = 'registry_id', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM vaccine_registry)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'mortality', column_name = 'member_id', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM mortality)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'product_availability', column_name = 'cvx_code', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM product_availability)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
