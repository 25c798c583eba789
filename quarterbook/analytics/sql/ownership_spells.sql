WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), islands AS (
    SELECT
        cert, callymd, top_rssd,
        row_number() OVER (PARTITION BY cert ORDER BY callymd)
            - row_number() OVER (PARTITION BY cert, top_rssd ORDER BY callymd) AS island
    FROM owners
), spells AS (
    SELECT cert, top_rssd, min(callymd) AS first_date, max(callymd) AS last_date, count(*) AS report_count
    FROM islands
    GROUP BY cert, top_rssd, island
)
SELECT
    cert, (row_number() OVER history)::INT AS spell_no, top_rssd, first_date, last_date, report_count,
    CASE WHEN lead(first_date) OVER history IS NOT NULL THEN 'change'
        WHEN last_date = (SELECT max(callymd) FROM call_reports) THEN 'open' ELSE 'exit' END AS ended_by
FROM spells
WINDOW history AS (PARTITION BY cert ORDER BY first_date)
