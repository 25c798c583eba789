WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY callymd, top_rssd) AS banks FROM owners
)
SELECT
    o.callymd,
    CASE WHEN n.cert IS NULL THEN 'exit' WHEN o.top_rssd IS NULL OR n.top_rssd IS NULL THEN 'unknown'
        WHEN n.banks = 1 THEN 'sole_bank' ELSE 'joined_group' END AS kind,
    count(*) AS bank_count,
    coalesce(sum(o.asset), 0)::BIGINT AS asset_sum,
    coalesce(sum(o.depdom), 0)::BIGINT AS depdom_sum
FROM owners o LEFT JOIN sized n ON n.cert = o.cert AND n.callymd = last_day(o.callymd + INTERVAL 3 MONTH)
WHERE last_day(o.callymd + INTERVAL 3 MONTH) IN (SELECT callymd FROM call_reports)
    AND (o.top_rssd = n.top_rssd) IS NOT TRUE
GROUP BY ALL
