SELECT * FROM (
    SELECT v.CellId, count(*) FILTER (WHERE v.y IN (0, f.size_y - 1) OR v.x IN (0, f.size_x - 1)) AS n_side,
           count(*) FILTER (WHERE v.z = f.size_z - 1) AS n_top, count(*) FILTER (WHERE v.z = 0) AS n_bottom,
           count(*) AS volume
    FROM cell_voxels v
    JOIN (SELECT DISTINCT CellId, MembraneSegmentationReadPath AS path FROM cells) c ON c.CellId = v.CellId
    JOIN image_files f ON f.path = c.path
    WHERE v.in_membrane
    GROUP BY v.CellId)
WHERE n_side + n_top + n_bottom > 0
