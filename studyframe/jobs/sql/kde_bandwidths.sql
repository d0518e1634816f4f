WITH
-- include: _exams
-- include: _kde
done AS (SELECT 1)
SELECT grp AS metric, n, s, iqr, bandwidth, NOT (h0 > 0) AS fallback FROM kde_bands
