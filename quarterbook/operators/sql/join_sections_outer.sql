WITH stru AS (
    SELECT *, 1 AS here FROM stru_rows WHERE callymd IS NOT NULL AND cert IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY callymd, cert) = 1
), fts AS (
    SELECT *, 1 AS here FROM fts_rows WHERE callymd IS NOT NULL AND cert IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY callymd, cert) = 1
), cdi AS (
    SELECT *, 1 AS here FROM cdi_rows WHERE callymd IS NOT NULL AND cert IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY callymd, cert) = 1
), rat AS (
    SELECT *, 1 AS here FROM rat_rows WHERE callymd IS NOT NULL AND cert IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY callymd, cert) = 1
)
SELECT
    callymd, cert, name, rssdid, rssdhcd, rssdhcr, stalp, fts.asset, depdom, eq, numemp, aaslrind,
    CASE WHEN NOT isnan(eqtanr) THEN eqtanr END AS eqtanr,
    CASE WHEN NOT isnan(roa) THEN roa END AS roa,
    list_count([stru.here, fts.here, cdi.here, rat.here])::INT AS section_count
FROM stru
FULL JOIN fts USING (callymd, cert)
FULL JOIN cdi USING (callymd, cert)
FULL JOIN rat USING (callymd, cert)
