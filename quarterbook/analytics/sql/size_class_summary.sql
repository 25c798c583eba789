WITH classed AS (
    SELECT *, CASE
        WHEN asset IS NULL THEN 'unknown' WHEN asset < 100000 THEN 'small' WHEN asset < 1000000 THEN 'medium'
        ELSE 'large' END AS size_class
    FROM call_reports
    UNION ALL
    SELECT *, 'all' FROM call_reports
)
SELECT
    callymd, size_class, count(*) AS bank_count,
    coalesce(sum(asset), 0)::BIGINT AS asset_sum,
    coalesce(sum(depdom), 0)::BIGINT AS depdom_sum,
    coalesce(sum(eq), 0)::BIGINT AS eq_sum,
    asset_sum / nullif(eq_sum, 0) AS leverage,
    median(eqtanr) FILTER (NOT isnan(eqtanr)) AS median_eqtanr
FROM classed
GROUP BY callymd, size_class
