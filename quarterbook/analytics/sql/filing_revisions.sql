WITH usable AS (
    SELECT
        *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd,
        row_number() OVER (PARTITION BY callymd, cert ORDER BY received_at, filing_id) AS from_first,
        row_number() OVER (PARTITION BY callymd, cert ORDER BY received_at DESC, filing_id DESC) AS from_last
    FROM report_filings
    WHERE cert IS NOT NULL AND callymd = last_day(callymd) AND month(callymd) % 3 = 0
)
SELECT
    callymd,
    count(*) AS reports,
    count(*) FILTER (f.filing_id <> l.filing_id) AS amended,
    count(*) FILTER ([f.asset, f.depdom, f.eq] IS DISTINCT FROM [l.asset, l.depdom, l.eq]) AS amounts_revised,
    count(*) FILTER (f.top_rssd IS DISTINCT FROM l.top_rssd) AS holder_revised,
    100 * (coalesce(sum(l.asset), 0) - sum(f.asset)) / nullif(abs(sum(f.asset)), 0) AS asset_revision_pct,
    100 * (coalesce(sum(l.depdom), 0) - sum(f.depdom)) / nullif(abs(sum(f.depdom)), 0) AS depdom_revision_pct,
    100 * (coalesce(sum(l.eq), 0) - sum(f.eq)) / nullif(abs(sum(f.eq)), 0) AS eq_revision_pct
FROM usable f JOIN usable l USING (callymd, cert)
WHERE f.from_first = 1 AND l.from_last = 1
GROUP BY callymd
