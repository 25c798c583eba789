WITH ruled AS (
    SELECT callymd, depdom, 'bank' AS holder_rule, cert AS firm FROM call_reports
    UNION ALL SELECT callymd, depdom, 'raw', coalesce(rssdhcr, rssdid) FROM call_reports
    UNION ALL SELECT callymd, depdom, 'direct', coalesce(nullif(rssdhcd, 0), nullif(rssdid, 0)) FROM call_reports
    UNION ALL
    SELECT callymd, depdom, 'top', coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) FROM call_reports
), shares AS (
    SELECT
        callymd, holder_rule,
        100 * sum(depdom) / nullif(sum(sum(depdom)) OVER (PARTITION BY callymd, holder_rule), 0) AS share
    FROM ruled
    GROUP BY callymd, holder_rule, firm
)
SELECT callymd, holder_rule, count(*) AS firm_count, coalesce(sum(share * share), 0) AS hhi
FROM shares
GROUP BY callymd, holder_rule
