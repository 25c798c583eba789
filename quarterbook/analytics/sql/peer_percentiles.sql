WITH measures AS (
    SELECT callymd, cert, asset, depdom, CASE WHEN NOT isnan(eqtanr) THEN eqtanr END AS eqtanr FROM call_reports
)
SELECT
    callymd, cert,
    CASE WHEN asset IS NOT NULL
        THEN 100 * cume_dist() OVER (PARTITION BY callymd, asset IS NULL ORDER BY asset) END AS asset_pct,
    CASE WHEN depdom IS NOT NULL
        THEN 100 * cume_dist() OVER (PARTITION BY callymd, depdom IS NULL ORDER BY depdom) END AS depdom_pct,
    CASE WHEN eqtanr IS NOT NULL
        THEN 100 * cume_dist() OVER (PARTITION BY callymd, eqtanr IS NULL ORDER BY eqtanr) END AS eqtanr_pct
FROM measures
