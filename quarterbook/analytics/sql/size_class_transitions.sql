WITH year_ends AS (
    SELECT year(callymd)::INT AS report_year, cert, CASE
        WHEN asset IS NULL THEN 'unknown' WHEN asset < 100000 THEN 'small' WHEN asset < 1000000 THEN 'medium'
        ELSE 'large' END AS size_class
    FROM call_reports
    WHERE month(callymd) = 12
), moves AS (
    SELECT o.report_year, o.size_class AS from_class, coalesce(n.size_class, 'gone') AS to_class, count(*) AS bank_count
    FROM year_ends o LEFT JOIN year_ends n ON n.cert = o.cert AND n.report_year = o.report_year + 1
    WHERE o.report_year + 1 IN (SELECT report_year FROM year_ends)
    GROUP BY ALL
)
SELECT *, 100 * bank_count / sum(bank_count) OVER (PARTITION BY report_year, from_class) AS share_pct FROM moves
