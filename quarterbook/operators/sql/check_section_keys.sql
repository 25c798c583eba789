WITH counted AS (
    SELECT
        'stru' AS section_name, callymd, cert, count(*) AS row_count,
        count(DISTINCT (name, rssdid, rssdhcd, rssdhcr, stalp)) AS version_count
    FROM stru_rows GROUP BY ALL
    UNION ALL
    SELECT 'fts', callymd, cert, count(*), count(DISTINCT (asset, depdom, eq)) FROM fts_rows GROUP BY ALL
    UNION ALL
    SELECT 'cdi', callymd, cert, count(*), count(DISTINCT (asset, numemp, aaslrind)) FROM cdi_rows GROUP BY ALL
    UNION ALL
    SELECT 'rat', callymd, cert, count(*), count(DISTINCT (nullif(eqtanr, 'NaN'), nullif(roa, 'NaN')))
    FROM rat_rows GROUP BY ALL
)
SELECT *, CASE
    WHEN callymd IS NULL OR cert IS NULL THEN 'null_key' WHEN version_count > 1 THEN 'conflict' ELSE 'repeat'
END AS problem
FROM counted
WHERE callymd IS NULL OR cert IS NULL OR row_count > 1
