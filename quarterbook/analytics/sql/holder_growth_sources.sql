WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), ends AS (
    SELECT last_day(callymd - INTERVAL 3 MONTH) AS callymd, cert, top_rssd AS new_top, coalesce(depdom, 0) AS new_dep
    FROM owners
), steps AS (
    SELECT *, unnest(list_distinct([old_top, new_top])) AS top_rssd
    FROM (SELECT callymd, cert, top_rssd AS old_top, coalesce(depdom, 0) AS old_dep FROM owners)
    FULL JOIN ends USING (callymd, cert)
), sides AS (
    SELECT *, old_top IS NOT DISTINCT FROM top_rssd AS had, new_top IS NOT DISTINCT FROM top_rssd AS has
    FROM steps
    WHERE callymd IN (SELECT callymd FROM owners) AND callymd IN (SELECT callymd FROM ends)
)
SELECT
    callymd, top_rssd,
    coalesce(sum(old_dep) FILTER (had), 0)::BIGINT AS start_deposits,
    coalesce(sum(new_dep - old_dep) FILTER (had AND has), 0)::BIGINT AS organic,
    coalesce(sum(new_dep) FILTER (NOT had AND old_dep IS NOT NULL), 0)::BIGINT AS bought,
    coalesce(sum(new_dep) FILTER (old_dep IS NULL), 0)::BIGINT AS entered,
    coalesce(sum(old_dep) FILTER (NOT has AND new_dep IS NOT NULL), 0)::BIGINT AS sold,
    coalesce(sum(old_dep) FILTER (new_dep IS NULL), 0)::BIGINT AS exited,
    coalesce(sum(new_dep) FILTER (has), 0)::BIGINT AS end_deposits
FROM sides
GROUP BY callymd, top_rssd
