WITH winners AS (
    SELECT * FROM report_filings
    WHERE cert IS NOT NULL AND callymd = last_day(callymd) AND month(callymd) % 3 = 0
    QUALIFY row_number() OVER (PARTITION BY callymd, cert ORDER BY received_at DESC, filing_id DESC) = 1
), amended AS (
    SELECT callymd, cert, rssdid, rssdhcd, rssdhcr, asset, depdom, eq FROM winners
    UNION ALL
    SELECT callymd, cert, rssdid, rssdhcd, rssdhcr, asset, depdom, eq
    FROM call_reports ANTI JOIN winners USING (callymd, cert)
), firms AS (
    SELECT callymd, sum(depdom) AS deposits, sum(sum(depdom)) OVER (PARTITION BY callymd) AS total
    FROM amended
    WHERE callymd > DATE '2011-07-21' AND callymd IN (SELECT callymd FROM winners)
    GROUP BY callymd, coalesce(rssdhcr, rssdid)
)
SELECT
    callymd, coalesce(total, 0)::BIGINT AS depdom_t, coalesce(sum(pow(100 * deposits / nullif(total, 0), 2)), 0) AS hhi
FROM firms
GROUP BY callymd, total
