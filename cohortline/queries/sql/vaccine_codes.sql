-- The HPV vaccines with their registry, procedure and pharmacy codes.
SELECT * FROM (
    VALUES
        ('HPV4', 62, '90649', '00006-4045-41'),
        ('HPV9', 165, '90651', '00006-4121-02'),
        ('HPV2', 118, '90650', '58160-0830-11')
) codes(product, cvx_code, proc_code, ndc)
