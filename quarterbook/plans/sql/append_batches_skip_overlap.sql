SELECT callymd, cert, asset, depdom, eq, lnlsnet, netincq, batch_id
FROM fts_batches ANTI JOIN fts_rows USING (callymd, cert)
WHERE callymd IS NOT NULL AND cert IS NOT NULL
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY callymd, cert)
UNION ALL
SELECT callymd, cert, asset, depdom, eq, NULL, NULL, NULL FROM fts_rows
