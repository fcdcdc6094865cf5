-- uses: registry_reconciliation, qc_flagged_records
SELECT
    unnest(['status', 'totals', 'totals', 'totals', 'totals']) AS section,
    unnest([if(bad > 0, 'ANOMALY DETECTED', 'NO ANOMALY'), 'records_total', 'records_flagged', 'members_total',
            'members_flagged']) AS item,
    unnest([bad, records, bad, members, bad_members]) AS n,
    unnest([NULL, NULL, 100 * bad / nullif(records, 0), NULL, 100 * bad_members / nullif(members, 0)]) AS pct
FROM (
    SELECT count(*) AS records, count(*) FILTER (flagged) AS bad, count(DISTINCT member_id) AS members,
           count(DISTINCT member_id) FILTER (flagged) AS bad_members
    FROM registry_reconciliation)
UNION ALL
SELECT 'by_source', source, count(*), NULL FROM qc_flagged_records WHERE source NOTNULL GROUP BY source
UNION ALL
SELECT 'by_reason', reason, count(*), NULL FROM qc_flagged_records WHERE reason NOTNULL GROUP BY reason
UNION ALL
SELECT 'by_product', reg_product, count(*), NULL FROM qc_flagged_records WHERE reg_product NOTNULL GROUP BY reg_product
