SELECT callymd, 'shared_own_id' AS problem, rssdid AS rssd, count(*) AS bank_count, min(cert) AS lowest_cert
FROM call_reports WHERE rssdid <> 0 GROUP BY callymd, rssdid HAVING count(*) > 1
UNION ALL
SELECT callymd, 'several_tops', rssdhcd, count(*), min(cert)
FROM call_reports WHERE rssdhcd <> 0 GROUP BY callymd, rssdhcd HAVING count(DISTINCT nullif(rssdhcr, 0)) > 1
UNION ALL
SELECT callymd, 'own_holder', rssdid, count(*), min(cert)
FROM call_reports WHERE rssdid <> 0 AND (rssdid = rssdhcd OR rssdid = rssdhcr) GROUP BY callymd, rssdid
