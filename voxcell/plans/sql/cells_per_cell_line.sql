SELECT CellLineId, max(CellLineName) AS CellLineName, max(StructureName) AS StructureName,
       max(ProteinName) AS ProteinName, count(DISTINCT CellId) AS n_cells,
       count(DISTINCT FOVId) AS n_fovs, min(FOVImageDate) AS first_image, max(FOVImageDate) AS last_image
FROM manifest GROUP BY CellLineId
