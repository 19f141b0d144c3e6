SELECT l.image_id, l.channel, l.label, any_value(f.kind) AS kind,
       count(DISTINCT (l.z, l.y, l.x)) AS n_voxels, min(l.z) AS min_z, max(l.z) AS max_z
FROM (SELECT image_id, z, y, x, CAST(generate_subscripts(labels, 1) - 1 AS INTEGER) AS channel,
             unnest(labels) AS label FROM label_voxels) l
LEFT JOIN image_files f ON f.image_id = l.image_id
WHERE l.label > 0
GROUP BY l.image_id, l.channel, l.label
