WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), steps AS (
    SELECT
        o.callymd, o.cert, o.top_rssd <> p.top_rssd AS taken_over,
        CASE WHEN o.depdom > 0 AND p.depdom > 0 THEN 100 * ln(o.depdom / p.depdom) END AS growth,
        CASE WHEN NOT isnan(o.eqtanr) THEN o.eqtanr END AS capital
    FROM owners o LEFT JOIN owners p ON p.cert = o.cert AND p.callymd = last_day(o.callymd - INTERVAL 3 MONTH)
), compared AS (
    SELECT
        *, growth - avg(growth) OVER (PARTITION BY callymd) AS growth_excess,
        capital - avg(capital) OVER (PARTITION BY callymd) AS capital_excess
    FROM steps
)
SELECT
    (date_diff('month', e.callymd, r.callymd) // 3)::INT AS event_quarter,
    count(*) AS reports,
    avg(r.growth) AS deposit_growth,
    avg(r.capital) AS eqtanr,
    avg(r.growth_excess) AS deposit_growth_excess,
    avg(r.capital_excess) AS eqtanr_excess
FROM steps e JOIN compared r ON r.cert = e.cert AND abs(date_diff('month', e.callymd, r.callymd)) <= 12
WHERE e.taken_over
GROUP BY event_quarter
ORDER BY event_quarter
