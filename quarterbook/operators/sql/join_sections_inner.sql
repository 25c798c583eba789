WITH stru AS (
    SELECT *, 1 AS here FROM stru_rows WHERE callymd IS NOT NULL AND cert IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY callymd, cert) = 1
), fts AS (
    SELECT *, 1 AS here FROM fts_rows WHERE callymd IS NOT NULL AND cert IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY callymd, cert) = 1
), rat AS (
    SELECT *, 1 AS here FROM rat_rows WHERE callymd IS NOT NULL AND cert IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY callymd, cert) = 1
)
SELECT callymd, cert, name, depdom, eq, CASE WHEN NOT isnan(eqtanr) THEN eqtanr END AS eqtanr
FROM stru JOIN fts USING (callymd, cert) JOIN rat USING (callymd, cert)
