WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), firms AS (
    SELECT
        callymd, stalp, top_rssd, coalesce(sum(depdom), 0) AS deposits,
        100 * sum(depdom) / nullif(sum(sum(depdom)) OVER (PARTITION BY callymd, stalp), 0) AS share
    FROM owners
    WHERE callymd > DATE '2011-07-21'
    GROUP BY callymd, stalp, top_rssd
)
SELECT
    callymd, stalp, count(*) AS firm_count, sum(deposits)::BIGINT AS depdom_sum,
    coalesce(sum(share * share), 0) AS hhi,
    first(top_rssd ORDER BY deposits DESC, top_rssd) FILTER (top_rssd IS NOT NULL) AS leader_rssd
FROM firms
GROUP BY callymd, stalp
