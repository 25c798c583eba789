WITH banks AS (
    SELECT
        callymd, cert, depdom, coalesce(rssdhcr, rssdid) AS bhc_id,
        coalesce(sum(depdom) OVER (PARTITION BY callymd), 0)::BIGINT AS depdom_t
    FROM call_reports
    WHERE callymd > DATE '2011-07-21'
), shares AS (
    SELECT callymd, cert, bhc_id, depdom_t, 100 * depdom::DOUBLE / nullif(depdom_t, 0) AS mkt_sh FROM banks
)
SELECT *, coalesce(sum(mkt_sh) OVER (PARTITION BY callymd, bhc_id), 0) AS holder_mkt_sh FROM shares
