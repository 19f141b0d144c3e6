SELECT count(*) AS n_rows, count(DISTINCT FOVId) AS n_fovs,
       count(*) FILTER (WHERE FOVId IS NULL) AS n_null_fov, count(DISTINCT CellId) AS n_cells
FROM manifest
