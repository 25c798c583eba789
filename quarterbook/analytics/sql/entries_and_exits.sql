WITH dates AS (
    SELECT callymd, lag(callymd) OVER (ORDER BY callymd) AS previous_date FROM call_reports GROUP BY callymd
), lives AS (
    SELECT cert, min(callymd) AS first_date, max(callymd) AS last_date FROM call_reports GROUP BY cert
), steps AS (
    SELECT *
    FROM (SELECT callymd, cert, true AS here FROM call_reports)
    FULL JOIN (
        SELECT d.callymd, r.cert, true AS was_here FROM call_reports r JOIN dates d ON d.previous_date = r.callymd
    ) USING (callymd, cert)
)
SELECT
    callymd, previous_date,
    count(here) AS bank_count,
    count(*) FILTER (first_date = callymd) AS entered,
    count(*) FILTER (was_here IS NULL AND first_date < callymd) AS returned,
    count(*) FILTER (here IS NULL AND last_date > callymd) AS paused,
    count(*) FILTER (here IS NULL AND last_date < callymd) AS exited
FROM steps JOIN dates USING (callymd) JOIN lives USING (cert)
WHERE previous_date IS NOT NULL
GROUP BY callymd, previous_date
