SELECT s.year, s.month, s.n AS transformed_rows, coalesce(f.n, 0) AS fact_rows, s.n = coalesce(f.n, 0) AS ok
FROM (SELECT year, month, CAST(count(*) AS BIGINT) AS n FROM stored GROUP BY year, month) s
LEFT JOIN (SELECT year, month, CAST(count(*) AS BIGINT) AS n FROM fact GROUP BY year, month) f
  ON s.year = f.year AND s.month = f.month
