SELECT CellId, count(*) FILTER (WHERE in_membrane) AS volume,
       count(*) FILTER (WHERE in_nucleus) AS nucleus_volume,
       avg(CASE WHEN in_membrane THEN z END) AS center_z, avg(CASE WHEN in_membrane THEN y END) AS center_y,
       avg(CASE WHEN in_membrane THEN x END) AS center_x,
       avg(CASE WHEN in_nucleus THEN dna END) AS dna_mean_nucleus,
       coalesce(sum(CASE WHEN in_nucleus THEN dna END), 0) AS dna_sum_nucleus
FROM masked GROUP BY CellId HAVING count(*) FILTER (WHERE in_membrane) > 0
