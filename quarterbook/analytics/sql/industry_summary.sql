SELECT
    callymd,
    coalesce(sum(asset), 0)::BIGINT AS asset_sum,
    coalesce(sum(depdom), 0)::BIGINT AS depdom_sum,
    coalesce(sum(eq), 0)::BIGINT AS eq_sum,
    count(DISTINCT cert) AS count,
    count(DISTINCT [coalesce(rssdhcr, rssdid)]) AS bhc_count,
    asset_sum / nullif(eq_sum, 0) AS leverage,
    count(DISTINCT cert) / bhc_count AS bk_to_bhc
FROM call_reports
GROUP BY callymd
ORDER BY callymd
