SELECT CellId,
       avg(CASE WHEN in_membrane THEN z END) AS memb_z, avg(CASE WHEN in_membrane THEN y END) AS memb_y,
       avg(CASE WHEN in_membrane THEN x END) AS memb_x, avg(CASE WHEN in_nucleus THEN z END) AS nuc_z,
       avg(CASE WHEN in_nucleus THEN y END) AS nuc_y, avg(CASE WHEN in_nucleus THEN x END) AS nuc_x
FROM cell_voxels GROUP BY CellId
