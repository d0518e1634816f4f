-- Silverman bandwidths and 200-point Gaussian densities of the valid deltas per metric.
kde_values AS (SELECT metric AS grp, delta AS d FROM exam_pairs WHERE delta IS NOT NULL AND NOT delta_failed),
kde_stats AS (
  SELECT grp, count(*) AS n, stddev_samp(d) AS s,
         quantile_cont(d, 0.75) - quantile_cont(d, 0.25) AS iqr, min(d) AS lo, max(d) AS hi
  FROM kde_values GROUP BY grp HAVING count(*) >= 2
),
kde_bands AS (
  SELECT *, 0.9 * least(s, iqr / 1.34) * pow(n, -0.2) AS h0,
         CASE WHEN 0.9 * least(s, iqr / 1.34) * pow(n, -0.2) > 0 THEN 0.9 * least(s, iqr / 1.34) * pow(n, -0.2)
              WHEN s > 0 THEN s * 0.5 ELSE 1.0 END AS bandwidth
  FROM kde_stats
),
kde_grid AS (
  SELECT grp, n, bandwidth, g AS grid_idx,
         CASE WHEN g = 199 THEN hi + 3 * bandwidth
              ELSE (lo - 3 * bandwidth) + g * ((hi + 3 * bandwidth) - (lo - 3 * bandwidth)) / 199.0 END AS x
  FROM kde_bands, range(200) t(g)
),
kde_curve AS (
  SELECT g.grp, CAST(g.grid_idx AS INTEGER) AS grid_idx, g.x,
         sum(exp(-0.5 * ((g.x - v.d) / g.bandwidth) * ((g.x - v.d) / g.bandwidth))) / (g.n * g.bandwidth * sqrt(2 * pi()))
           AS density,
         g.bandwidth, g.n
  FROM kde_grid g JOIN kde_values v ON v.grp = g.grp
  GROUP BY g.grp, g.grid_idx, g.x, g.bandwidth, g.n
)
