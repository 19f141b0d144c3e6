SELECT CellId,
       'results/standardized_fovs/' || CAST(FOVId AS VARCHAR) || '.ome.tiff' AS StandardizedFOVPath,
       'results/cell_features/' || CAST(CellId AS VARCHAR) || '.json' AS CellFeaturesPath,
       'results/cell_images_3d/' || CAST(CellId AS VARCHAR) || '.ome.tiff' AS CellImage3DPath,
       'results/cell_images_2d_all_proj/' || CAST(CellId AS VARCHAR) || '.png' AS CellImage2DAllProjectionsPath,
       'results/cell_images_2d_yx_proj/' || CAST(CellId AS VARCHAR) || '.png' AS CellImage2DYXProjectionPath
FROM manifest WHERE FOVId IS NOT NULL
