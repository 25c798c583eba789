WITH RECURSIVE held AS (
    SELECT callymd, cert, nullif(rssdid, 0) AS own, rssdhcd AS holder
    FROM call_reports
    WHERE rssdhcd <> 0 AND rssdhcd IS DISTINCT FROM rssdid
), links AS (
    SELECT callymd, own, arg_min(holder, cert) AS holder FROM held WHERE own IS NOT NULL GROUP BY callymd, own
), walks AS (
    SELECT callymd, cert, holder AS reached, [holder] AS path, false AS looped FROM held
    UNION ALL
    SELECT w.callymd, w.cert, l.holder, list_append(w.path, l.holder), list_contains(w.path, l.holder)
    FROM walks w JOIN links l ON l.callymd = w.callymd AND l.own = w.reached
    WHERE NOT w.looped
)
SELECT
    callymd, cert,
    CASE WHEN NOT looped THEN reached END AS root_rssd,
    CASE WHEN NOT looped THEN len(path)::INT END AS chain_length,
    looped AS in_cycle
FROM walks
QUALIFY row_number() OVER (PARTITION BY callymd, cert ORDER BY len(path) DESC) = 1
