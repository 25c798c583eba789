WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
)
SELECT
    year(n.callymd)::INT AS move_year, o.top_rssd AS from_holder, n.top_rssd AS to_holder, count(*) AS move_count,
    coalesce(sum(o.asset), 0)::BIGINT AS asset_sum,
    coalesce(sum(o.depdom), 0)::BIGINT AS depdom_sum
FROM owners o JOIN owners n ON n.cert = o.cert AND n.callymd = last_day(o.callymd + INTERVAL 3 MONTH)
WHERE o.top_rssd <> n.top_rssd
GROUP BY ALL
