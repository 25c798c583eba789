WITH compared AS (
    SELECT
        batch_id, callymd, cert,
        (SELECT count(*) FROM fts_rows s WHERE s.callymd = b.callymd AND s.cert = b.cert) AS stored_rows,
        EXISTS (
            SELECT 1 FROM fts_rows s
            WHERE s.callymd = b.callymd AND s.cert = b.cert AND s.asset IS NOT DISTINCT FROM b.asset
                AND s.depdom IS NOT DISTINCT FROM b.depdom AND s.eq IS NOT DISTINCT FROM b.eq
        ) AS known
    FROM fts_batches b
)
SELECT batch_id, callymd, cert, count(*) AS batch_rows, stored_rows, bool_and(known) AS same_values
FROM compared
WHERE stored_rows > 0
GROUP BY ALL
