WITH lives AS (
    SELECT
        (year(min(callymd)) // 10 * 10)::INT AS entry_decade,
        (date_diff('month', min(callymd), max(callymd)) // 3 + 1)::INT AS age_quarters,
        max(callymd) < (SELECT max(callymd) FROM call_reports) AS exited
    FROM call_reports
    GROUP BY cert
    HAVING min(callymd) > (SELECT min(callymd) FROM call_reports)
), ages AS (
    SELECT
        entry_decade, age_quarters,
        (sum(count(*)) OVER (PARTITION BY entry_decade ORDER BY age_quarters DESC))::BIGINT AS exposed,
        count(*) FILTER (exited) AS exits,
        count(*) FILTER (NOT exited) AS censored
    FROM lives
    GROUP BY entry_decade, age_quarters
)
SELECT *, product((exposed - exits) / exposed) OVER (PARTITION BY entry_decade ORDER BY age_quarters) AS survival
FROM ages
