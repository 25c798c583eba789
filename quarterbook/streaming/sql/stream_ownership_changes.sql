WITH winners AS (
    SELECT * FROM report_filings
    WHERE cert IS NOT NULL AND callymd = last_day(callymd) AND month(callymd) % 3 = 0
    QUALIFY row_number() OVER (PARTITION BY callymd, cert ORDER BY received_at DESC, filing_id DESC) = 1
), owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM winners
)
SELECT
    o.callymd, o.cert, n.callymd AS callymd_next, o.top_rssd, n.top_rssd AS top_rssd_next,
    o.filing_id, n.filing_id AS filing_id_next
FROM owners o JOIN owners n ON n.cert = o.cert AND n.callymd = last_day(o.callymd + INTERVAL 3 MONTH)
WHERE (o.top_rssd = n.top_rssd) IS NOT TRUE
