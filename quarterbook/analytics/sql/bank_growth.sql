SELECT
    r.callymd, r.cert,
    CASE WHEN q1.asset > 0 THEN 100 * (r.asset - q1.asset)::DOUBLE / q1.asset END AS asset_qoq,
    CASE WHEN q4.asset > 0 THEN 100 * (r.asset - q4.asset)::DOUBLE / q4.asset END AS asset_yoy,
    CASE WHEN q1.depdom > 0 THEN 100 * (r.depdom - q1.depdom)::DOUBLE / q1.depdom END AS depdom_qoq,
    CASE WHEN q4.depdom > 0 THEN 100 * (r.depdom - q4.depdom)::DOUBLE / q4.depdom END AS depdom_yoy,
    r.netincq + q1.netincq + q2.netincq + q3.netincq AS netinc_ttm
FROM call_reports r
LEFT JOIN call_reports q1 ON q1.cert = r.cert AND q1.callymd = last_day(r.callymd - INTERVAL 3 MONTH)
LEFT JOIN call_reports q2 ON q2.cert = r.cert AND q2.callymd = last_day(r.callymd - INTERVAL 6 MONTH)
LEFT JOIN call_reports q3 ON q3.cert = r.cert AND q3.callymd = last_day(r.callymd - INTERVAL 9 MONTH)
LEFT JOIN call_reports q4 ON q4.cert = r.cert AND q4.callymd = last_day(r.callymd - INTERVAL 12 MONTH)
