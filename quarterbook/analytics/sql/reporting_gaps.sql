WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), pairs AS (
    SELECT
        cert, callymd AS last_before, lead(callymd) OVER history AS first_after,
        top_rssd AS holder_before, lead(top_rssd) OVER history AS holder_after
    FROM owners
    WINDOW history AS (PARTITION BY cert ORDER BY callymd)
)
SELECT cert, last_before, first_after, count(*)::INT AS missed_dates, holder_before, holder_after
FROM pairs JOIN (SELECT DISTINCT callymd FROM call_reports) ON callymd > last_before AND callymd < first_after
GROUP BY ALL
