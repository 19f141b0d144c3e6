SELECT FOVId, role, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value,
       CAST(arg_min(value, (-cnt, value)) AS INTEGER) AS mode_value
FROM (SELECT *, count(*) OVER (PARTITION BY FOVId, role, value) AS cnt
      FROM (UNPIVOT selected ON dna, membrane, structure, brightfield INTO NAME role VALUE value))
GROUP BY FOVId, role
