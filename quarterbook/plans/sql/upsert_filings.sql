WITH winners AS (
    SELECT * FROM report_filings
    WHERE cert IS NOT NULL AND callymd = last_day(callymd) AND month(callymd) % 3 = 0
    QUALIFY row_number() OVER (PARTITION BY callymd, cert ORDER BY received_at DESC, filing_id DESC) = 1
)
SELECT
    w.callymd, w.cert, r.name, w.rssdid, w.rssdhcd, w.rssdhcr, w.asset, w.depdom, w.eq, w.filing_id,
    CASE WHEN r.cert IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM winners w LEFT JOIN call_reports r ON r.callymd = w.callymd AND r.cert = w.cert
UNION ALL
SELECT callymd, cert, name, rssdid, rssdhcd, rssdhcr, asset, depdom, eq, NULL, 'kept'
FROM call_reports ANTI JOIN winners USING (callymd, cert)
