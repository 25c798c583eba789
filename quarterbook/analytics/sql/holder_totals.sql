WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
)
SELECT
    callymd, top_rssd, count(*) AS bank_count,
    coalesce(sum(asset), 0)::BIGINT AS asset_sum,
    coalesce(sum(depdom), 0)::BIGINT AS depdom_sum,
    coalesce(sum(eq), 0)::BIGINT AS eq_sum,
    asset_sum / nullif(eq_sum, 0) AS leverage,
    first(cert ORDER BY asset DESC NULLS LAST, cert) AS lead_cert
FROM owners
WHERE top_rssd IS NOT NULL
GROUP BY callymd, top_rssd
