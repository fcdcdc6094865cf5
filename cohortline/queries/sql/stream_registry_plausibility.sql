SELECT registry_id, member_id, dose_date, cvx_code, source, problem, days_outside::INT AS days_outside
FROM (
    SELECT *, 'unknown_code' AS problem FROM vaccine_registry ANTI JOIN product_availability USING (cvx_code)
    UNION ALL BY NAME
    SELECT
        *,
        CASE dose_date < available_from WHEN true THEN 'before_launch' WHEN false THEN 'after_withdrawal'
            ELSE 'no_date' END AS problem,
        if(dose_date < available_from, available_from - dose_date, dose_date - available_to) AS days_outside
    FROM vaccine_registry JOIN product_availability USING (cvx_code)
    WHERE dose_date IS NULL OR dose_date NOT BETWEEN available_from AND available_to)
