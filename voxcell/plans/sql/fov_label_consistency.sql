WITH listed AS (
    SELECT DISTINCT m.FOVId, m.CellIndex AS label FROM manifest m
    WHERE m.CellIndex > 0 AND m.FOVId IN (SELECT FOVId FROM fovs)
), present AS (
    SELECT DISTINCT ff.FOVId, lv.labels[ff.ChannelIndexMembraneSegmentation + 1] AS label
    FROM fov_files ff JOIN label_voxels lv ON lv.image_id = ff.mem_id
    WHERE ff.ChannelIndexMembraneSegmentation >= 0
      AND lv.labels[ff.ChannelIndexMembraneSegmentation + 1] > 0
)
SELECT fv.FOVId,
       (SELECT count(*) FROM listed l WHERE l.FOVId = fv.FOVId) AS n_listed,
       (SELECT count(*) FROM present p WHERE p.FOVId = fv.FOVId) AS n_present,
       (SELECT count(*) FROM listed l WHERE l.FOVId = fv.FOVId
          AND NOT EXISTS (SELECT 1 FROM present p WHERE p.FOVId = l.FOVId AND p.label = l.label)) AS n_listed_absent,
       (SELECT count(*) FROM present p WHERE p.FOVId = fv.FOVId
          AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.FOVId = p.FOVId AND l.label = p.label)) AS n_unlisted
FROM fovs fv
