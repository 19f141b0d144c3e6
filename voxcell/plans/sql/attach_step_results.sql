SELECT m.CellId, m.FOVId, o.path AS StandardizedFOVPath
FROM manifest m JOIN fovs fv ON fv.FOVId = m.FOVId CROSS JOIN run_dir d
JOIN (SELECT DISTINCT path FROM output_files) o
  ON o.path = d.out_dir || '/standardized_fovs/' || CAST(fv.FOVId AS VARCHAR) || '.ome.tiff'
