WITH winners AS (
    SELECT * FROM report_filings
    WHERE cert IS NOT NULL AND callymd = last_day(callymd) AND month(callymd) % 3 = 0
    QUALIFY row_number() OVER (PARTITION BY callymd, cert ORDER BY received_at DESC, filing_id DESC) = 1
), amended AS (
    SELECT callymd, cert, rssdid, rssdhcd, rssdhcr, asset, depdom, eq FROM winners
    UNION ALL
    SELECT callymd, cert, rssdid, rssdhcd, rssdhcr, asset, depdom, eq
    FROM call_reports ANTI JOIN winners USING (callymd, cert)
)
SELECT
    callymd,
    coalesce(sum(asset), 0)::BIGINT AS asset_sum,
    coalesce(sum(depdom), 0)::BIGINT AS depdom_sum,
    coalesce(sum(eq), 0)::BIGINT AS eq_sum,
    count(DISTINCT cert) AS count,
    count(DISTINCT [coalesce(rssdhcr, rssdid)]) AS bhc_count,
    asset_sum / nullif(eq_sum, 0) AS leverage,
    count(DISTINCT cert) / bhc_count AS bk_to_bhc
FROM amended
WHERE callymd IN (SELECT callymd FROM winners)
GROUP BY callymd
