WITH shares AS (
    SELECT callymd, 100 * sum(depdom) / nullif(sum(sum(depdom)) OVER (PARTITION BY callymd), 0) AS share
    FROM call_reports
    WHERE callymd > DATE '2011-07-21'
    GROUP BY callymd, coalesce(rssdhcr, rssdid)
)
SELECT callymd, coalesce(sum(share * share), 0) AS hhi FROM shares GROUP BY callymd ORDER BY callymd
