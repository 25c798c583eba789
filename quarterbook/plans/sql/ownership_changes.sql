WITH owners AS (
    SELECT
        callymd, cert, nullif(rssdid, 0) AS rssdid, nullif(rssdhcd, 0) AS rssdhcd, nullif(rssdhcr, 0) AS rssdhcr,
        coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd
    FROM call_reports
), sized AS (
    SELECT *, nullif(count(top_rssd) OVER (PARTITION BY callymd, top_rssd), 0) AS banks FROM owners
)
SELECT
    o.*, n.rssdid AS rssdid_next, n.rssdhcd AS rssdhcd_next, n.rssdhcr AS rssdhcr_next, n.top_rssd AS top_rssd_next,
    last_day(o.callymd + INTERVAL 3 MONTH) AS callymd_next,
    n.banks AS top_rssd_next_bankcnt,
    CASE WHEN last_day(o.callymd + INTERVAL 3 MONTH) IN (SELECT callymd FROM owners)
        THEN n.cert IS NOT NULL END AS exists_next
FROM owners o LEFT JOIN sized n ON n.cert = o.cert AND n.callymd = last_day(o.callymd + INTERVAL 3 MONTH)
WHERE o.callymd < (SELECT max(callymd) FROM owners) AND (o.top_rssd = n.top_rssd) IS NOT TRUE
ORDER BY o.callymd, o.cert
