SELECT p.FOVId, p.cell_a, p.cell_b, p.n_faces, p.n_faces / a.cell_faces AS share_a, p.n_faces / b.cell_faces AS share_b
FROM (
    SELECT FOVId, cell_a, cell_b, count(*) AS n_faces
    FROM (
        SELECT DISTINCT c.FOVId, least(v.CellId, w.CellId) AS cell_a, greatest(v.CellId, w.CellId) AS cell_b, v.z, v.y, v.x,
               w.z - v.z AS dz, w.y - v.y AS dy
        FROM cell_voxels v
        JOIN (SELECT DISTINCT CellId, FOVId FROM cells) c ON c.CellId = v.CellId
        JOIN (SELECT DISTINCT CellId, FOVId FROM cells) d ON d.FOVId = c.FOVId AND d.CellId <> c.CellId
        JOIN cell_voxels w ON w.CellId = d.CellId AND w.in_membrane AND abs(w.z - v.z) + abs(w.y - v.y) + abs(w.x - v.x) = 1
             AND w.z >= v.z AND w.y >= v.y AND w.x >= v.x
        WHERE v.in_membrane)
    GROUP BY FOVId, cell_a, cell_b) p
JOIN shapes a ON a.CellId = p.cell_a
JOIN shapes b ON b.CellId = p.cell_b
