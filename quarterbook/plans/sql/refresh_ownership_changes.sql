WITH winners AS (
    SELECT * FROM report_filings
    WHERE cert IS NOT NULL AND callymd = last_day(callymd) AND month(callymd) % 3 = 0
    QUALIFY row_number() OVER (PARTITION BY callymd, cert ORDER BY received_at DESC, filing_id DESC) = 1
), amended AS (
    SELECT callymd, cert, rssdid, rssdhcd, rssdhcr, asset, depdom, eq FROM winners
    UNION ALL
    SELECT callymd, cert, rssdid, rssdhcd, rssdhcr, asset, depdom, eq
    FROM call_reports ANTI JOIN winners USING (callymd, cert)
), panels AS (
    SELECT
        'old' AS panel, callymd, cert, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd
    FROM call_reports
    UNION ALL
    SELECT 'new', callymd, cert, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) FROM amended
), sized AS (
    SELECT
        *, max(callymd) OVER (PARTITION BY panel) AS latest,
        nullif(count(top_rssd) OVER (PARTITION BY panel, callymd, top_rssd), 0) AS banks
    FROM panels
), lists AS (
    SELECT o.panel, o.callymd, o.cert, [o.top_rssd, n.top_rssd, n.banks] AS entry
    FROM sized o
    LEFT JOIN sized n ON n.panel = o.panel AND n.cert = o.cert AND n.callymd = last_day(o.callymd + INTERVAL 3 MONTH)
    WHERE o.callymd < o.latest AND (o.top_rssd = n.top_rssd) IS NOT TRUE
), pairs AS (
    SELECT callymd, cert, first(entry) FILTER (panel = 'old') AS was, first(entry) FILTER (panel = 'new') AS now
    FROM lists
    GROUP BY callymd, cert
)
SELECT
    callymd, cert,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'altered' END AS outcome,
    coalesce(now, was)[1] AS top_rssd,
    coalesce(now, was)[2] AS top_rssd_next,
    coalesce(now, was)[3] AS top_rssd_next_bankcnt
FROM pairs
WHERE was IS DISTINCT FROM now
