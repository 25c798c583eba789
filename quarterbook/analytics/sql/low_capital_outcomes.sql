WITH lows AS (
    SELECT
        cert, min(callymd) AS first_low_date, max(callymd) AS last_low_date, count(*) AS low_reports,
        min(eqtanr) AS lowest_eqtanr
    FROM call_reports
    WHERE eqtanr <= 2 AND NOT isnan(eqtanr)
    GROUP BY cert
)
SELECT
    cert, first_low_date, last_low_date, low_reports, lowest_eqtanr, max(callymd) AS last_date,
    CASE WHEN bool_or(callymd > last_low_date AND eqtanr > 2 AND NOT isnan(eqtanr)) THEN 'recovered'
        WHEN max(callymd) < (SELECT max(callymd) FROM call_reports) THEN 'exited' ELSE 'open' END AS outcome
FROM lows JOIN call_reports USING (cert)
GROUP BY cert, first_low_date, last_low_date, low_reports, lowest_eqtanr
