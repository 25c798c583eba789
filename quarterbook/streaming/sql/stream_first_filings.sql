SELECT callymd, cert, filing_id, received_at, rssdid, rssdhcd, rssdhcr, asset, depdom, eq
FROM report_filings ANTI JOIN call_reports USING (callymd, cert)
WHERE cert IS NOT NULL AND callymd = last_day(callymd) AND month(callymd) % 3 = 0
QUALIFY row_number() OVER (PARTITION BY callymd, cert ORDER BY received_at, filing_id) = 1
