SELECT m.CellId, o.path IS NOT NULL AS done, o.path AS CellFeaturesPath
FROM (SELECT DISTINCT CellId FROM manifest) m CROSS JOIN run_dir d
LEFT JOIN (SELECT DISTINCT path FROM output_files) o
       ON o.path = d.out_dir || '/cell_features/' || CAST(m.CellId AS VARCHAR) || '.json'
