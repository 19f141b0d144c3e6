SELECT 'cells' AS step, CAST(CellId AS VARCHAR) AS id, reason FROM quarantine
UNION ALL
SELECT 'images' AS step, CAST(FOVId AS VARCHAR) AS id, reason FROM image_errors
UNION ALL
SELECT 'fov_constant' AS step, CAST(FOVId AS VARCHAR) AS id, 'varies:' || column_name AS reason FROM violations
