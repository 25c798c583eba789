WITH RECURSIVE owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), holders AS (
    SELECT top_rssd, max(callymd) AS last_date FROM owners WHERE top_rssd IS NOT NULL GROUP BY top_rssd
), successors AS (
    SELECT o.top_rssd, n.top_rssd AS successor
    FROM owners o
    JOIN holders h ON h.top_rssd = o.top_rssd AND h.last_date = o.callymd
    JOIN owners n ON n.cert = o.cert AND n.callymd = last_day(o.callymd + INTERVAL 3 MONTH)
    WHERE n.top_rssd IS NOT NULL
    GROUP BY o.top_rssd, n.top_rssd
    QUALIFY row_number() OVER (PARTITION BY o.top_rssd ORDER BY count(*) DESC, n.top_rssd) = 1
), walks AS (
    SELECT top_rssd, top_rssd AS reached, 0 AS hops FROM holders
    UNION ALL
    SELECT w.top_rssd, s.successor, w.hops + 1 FROM walks w JOIN successors s ON s.top_rssd = w.reached
)
SELECT
    h.top_rssd, h.last_date, s.successor, w.reached AS final_holder, w.hops,
    f.last_date = (SELECT max(callymd) FROM call_reports) AS still_active
FROM holders h
LEFT JOIN successors s ON s.top_rssd = h.top_rssd
JOIN walks w ON w.top_rssd = h.top_rssd
JOIN holders f ON f.top_rssd = w.reached
WHERE w.reached NOT IN (SELECT top_rssd FROM successors)
