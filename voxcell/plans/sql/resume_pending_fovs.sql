SELECT fv.FOVId, o.path IS NOT NULL AS done, o.path AS StandardizedFOVPath
FROM fovs fv CROSS JOIN run_dir d
LEFT JOIN (SELECT DISTINCT path FROM output_files) o
       ON o.path = d.out_dir || '/standardized_fovs/' || CAST(fv.FOVId AS VARCHAR) || '.ome.tiff'
