SELECT FOVId, role, count(*) FILTER (WHERE value = 65535) AS n_saturated,
       count(*) FILTER (WHERE value = 65535) / count(*) AS fraction
FROM (UNPIVOT selected ON dna, membrane, structure, brightfield INTO NAME role VALUE value)
GROUP BY FOVId, role HAVING count(*) FILTER (WHERE value = 65535) > 0
