WITH filings AS (
    SELECT DISTINCT
        filing_id, callymd, cert, make_timestamp(epoch_us(received_at))::DATE AS received_day,
        (cert IS NOT NULL AND callymd = last_day(callymd) AND month(callymd) % 3 = 0) IS TRUE AS usable
    FROM report_filings
)
SELECT
    received_day, count(*) AS filing_count, count(*) FILTER (NOT usable) AS unusable_count,
    count(*) FILTER (usable AND received_day - callymd > 30) AS late_count,
    count(DISTINCT cert) FILTER (usable) AS bank_count
FROM filings
GROUP BY received_day
