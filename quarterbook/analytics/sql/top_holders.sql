WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), firms AS (
    SELECT
        callymd, top_rssd, count(*) AS bank_count, coalesce(sum(depdom), 0)::BIGINT AS depdom_sum,
        sum(sum(depdom)) OVER (PARTITION BY callymd) AS total
    FROM owners
    GROUP BY callymd, top_rssd
), ranked AS (
    SELECT
        callymd, (row_number() OVER (PARTITION BY callymd ORDER BY depdom_sum DESC, top_rssd))::INT AS holder_rank,
        top_rssd, bank_count, depdom_sum, 100 * depdom_sum::DOUBLE / nullif(total, 0) AS share_pct
    FROM firms
    WHERE top_rssd IS NOT NULL
)
SELECT *, sum(share_pct) OVER (PARTITION BY callymd ORDER BY holder_rank) AS cumulative_pct
FROM ranked
WHERE holder_rank <= 10
