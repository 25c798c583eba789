WITH stacked AS (
    SELECT 'stru' AS section_name, callymd, cert, loaded_at FROM stru_rows
    UNION ALL SELECT 'fts', callymd, cert, loaded_at FROM fts_rows
    UNION ALL SELECT 'cdi', callymd, cert, loaded_at FROM cdi_rows
    UNION ALL SELECT 'rat', callymd, cert, loaded_at FROM rat_rows
), arrivals AS (
    SELECT callymd, cert, section_name, min(loaded_at) AS arrived_at
    FROM stacked
    WHERE callymd IS NOT NULL AND cert IS NOT NULL
    GROUP BY ALL
), reports AS (
    SELECT callymd, cert, list(section_name) AS arrived, min(arrived_at) AS first_at, max(arrived_at) AS last_at
    FROM arrivals
    GROUP BY ALL
)
SELECT
    callymd, cert, len(arrived)::INT AS section_count,
    coalesce(array_to_string([s FOR s IN ['cdi', 'fts', 'rat', 'stru'] IF NOT list_contains(arrived, s)], ','), '')
        AS awaited,
    first_at, CASE WHEN len(arrived) = 4 THEN last_at END AS complete_at
FROM reports
