WITH owners AS (
    SELECT *, coalesce(nullif(rssdhcr, 0), nullif(rssdhcd, 0), nullif(rssdid, 0)) AS top_rssd FROM call_reports
), named AS (
    SELECT *, trim(regexp_replace(upper(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain FROM owners
)
SELECT
    cert, callymd, lag(callymd) OVER history AS previous_date, lag(name) OVER history AS old_name, name AS new_name,
    lag(top_rssd) OVER history <> top_rssd AS holder_changed
FROM named
WHERE plain <> ''
WINDOW history AS (PARTITION BY cert ORDER BY callymd)
QUALIFY lag(plain) OVER history <> plain
