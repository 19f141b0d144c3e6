SELECT PlateId, upper(regexp_replace(WellName, '^\s+|\s+$', '', 'g')) AS well,
       count(DISTINCT CellId) AS n_cells, count(DISTINCT FOVId) AS n_fovs
FROM manifest GROUP BY ALL
