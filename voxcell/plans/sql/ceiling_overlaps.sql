SELECT ca.FOVId, a.CellId AS cell_a, b.CellId AS cell_b, count(*) AS n_shared
FROM raised_7 a JOIN cells ca ON ca.CellId = a.CellId
JOIN raised_7 b ON b.z = a.z AND b.y = a.y AND b.x = a.x AND b.CellId > a.CellId
JOIN cells cb ON cb.CellId = b.CellId AND cb.FOVId = ca.FOVId
GROUP BY ca.FOVId, a.CellId, b.CellId
