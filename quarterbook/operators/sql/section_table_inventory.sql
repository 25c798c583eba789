WITH stacked AS (
    SELECT 'stru' AS section_name, callymd, cert, loaded_at FROM stru_rows
    UNION ALL SELECT 'fts', callymd, cert, loaded_at FROM fts_rows
    UNION ALL SELECT 'cdi', callymd, cert, loaded_at FROM cdi_rows
    UNION ALL SELECT 'rat', callymd, cert, loaded_at FROM rat_rows
), keyed AS (
    SELECT *, count(DISTINCT section_name) OVER (PARTITION BY callymd, cert) AS holders
    FROM stacked
    WHERE callymd IS NOT NULL AND cert IS NOT NULL
), dates AS (
    SELECT callymd, count(DISTINCT cert) AS all_banks, unnest(['stru', 'fts', 'cdi', 'rat']) AS section_name
    FROM keyed
    GROUP BY callymd
)
SELECT
    section_name, callymd, count(cert) AS row_count, count(DISTINCT cert) AS bank_count,
    all_banks - count(DISTINCT cert) AS lacking_banks,
    count(DISTINCT cert) FILTER (holders = 1) AS only_here_banks,
    max(loaded_at) AS last_loaded_at
FROM dates LEFT JOIN keyed USING (section_name, callymd)
GROUP BY section_name, callymd, all_banks
