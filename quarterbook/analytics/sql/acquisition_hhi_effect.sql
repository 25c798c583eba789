WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), deals AS (
    SELECT
        o.callymd, o.stalp, o.top_rssd AS seller, n.top_rssd AS buyer, count(*) AS bank_count,
        coalesce(sum(o.depdom), 0)::BIGINT AS moved_deposits
    FROM owners o JOIN owners n ON n.cert = o.cert AND n.callymd = last_day(o.callymd + INTERVAL 3 MONTH)
    WHERE o.stalp IS NOT NULL AND o.top_rssd <> n.top_rssd
    GROUP BY ALL
), markets AS (
    SELECT
        callymd, stalp, seller, buyer, bank_count, moved_deposits,
        coalesce(sum(depdom) FILTER (top_rssd = seller), 0) AS s,
        coalesce(sum(depdom) FILTER (top_rssd = buyer), 0) AS b,
        nullif(sum(depdom), 0)::DOUBLE AS t
    FROM deals JOIN owners USING (callymd, stalp)
    GROUP BY ALL
)
SELECT * EXCLUDE (s, b, t), 20000 * moved_deposits::DOUBLE * (b - s + moved_deposits) / (t * t) AS hhi_change
FROM markets
