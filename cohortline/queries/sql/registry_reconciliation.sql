-- uses: registry_tests
SELECT
    * EXCLUDE (received_date, supported_since),
    supported_since IS NULL AS cross_discordant,
    (avail_violation OR cross_discordant) IS TRUE AS flagged,
    CASE WHEN flagged AND avail_violation NOTNULL THEN
        concat_ws('+', if(avail_violation, 'availability', NULL), if(cross_discordant, 'cross-source', NULL))
    END AS reason
FROM registry_tests
