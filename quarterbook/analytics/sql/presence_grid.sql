WITH cells AS (
    SELECT unnest((SELECT list(DISTINCT callymd) FROM call_reports)) AS callymd, cert
    FROM (SELECT DISTINCT cert FROM call_reports)
)
SELECT c.callymd, c.cert, r.cert IS NOT NULL AS present
FROM cells c LEFT JOIN call_reports r ON r.callymd = c.callymd AND r.cert = c.cert
