SELECT CellId, count(*) FILTER (WHERE in_nucleus) AS n_nucleus,
       count(*) FILTER (WHERE in_nucleus AND NOT in_membrane) AS n_outside,
       count(*) FILTER (WHERE in_nucleus AND NOT in_membrane) / count(*) FILTER (WHERE in_nucleus) AS fraction_outside
FROM cell_voxels GROUP BY CellId HAVING count(*) FILTER (WHERE in_nucleus) > 0
