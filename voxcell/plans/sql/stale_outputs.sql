SELECT path, reason FROM (
    SELECT path, CASE
        WHEN name LIKE '.%' THEN 'temporary'
        WHEN size_bytes = 0 THEN 'empty'
        WHEN folder IN ('cell_features', 'cell_images_3d', 'cell_images_2d_all_proj', 'cell_images_2d_yx_proj')
             AND split_part(name, '.', 1) NOT IN (SELECT CAST(CellId AS VARCHAR) FROM manifest) THEN 'unknown_id'
        WHEN folder = 'standardized_fovs'
             AND split_part(name, '.', 1) NOT IN (SELECT CAST(FOVId AS VARCHAR) FROM manifest
                                                   WHERE FOVId IS NOT NULL) THEN 'unknown_id'
        END AS reason
    FROM (SELECT path, size_bytes, regexp_extract(path, '([^/]+)$', 1) AS name,
                 regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder FROM output_files)
    WHERE folder <> 'diagnostic_sheets')
WHERE reason IS NOT NULL
