SELECT CellId, CAST(n AS INTEGER) AS n_present, n = 3 AS done FROM (
    SELECT m.CellId,
           (EXISTS (SELECT 1 FROM output_files o WHERE o.path = d.out_dir || '/cell_images_3d/' || CAST(m.CellId AS VARCHAR) || '.ome.tiff'))::INTEGER
         + (EXISTS (SELECT 1 FROM output_files o WHERE o.path = d.out_dir || '/cell_images_2d_all_proj/' || CAST(m.CellId AS VARCHAR) || '.png'))::INTEGER
         + (EXISTS (SELECT 1 FROM output_files o WHERE o.path = d.out_dir || '/cell_images_2d_yx_proj/' || CAST(m.CellId AS VARCHAR) || '.png'))::INTEGER AS n
    FROM (SELECT DISTINCT CellId FROM manifest) m CROSS JOIN run_dir d)
