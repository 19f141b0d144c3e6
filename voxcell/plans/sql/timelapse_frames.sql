SELECT v.image_id, count(DISTINCT v.t) AS n_frames, min(v.t) AS min_t, max(v.t) AS max_t,
       count(*) FILTER (WHERE v.t <> 0) AS n_rows_skipped, any_value(f.size_t) AS size_t
FROM raw_voxels v LEFT JOIN image_files f ON f.image_id = v.image_id
GROUP BY v.image_id
