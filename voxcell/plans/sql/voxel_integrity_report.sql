SELECT v.image_id, v.t, count(*) AS n_rows, count(DISTINCT (v.z, v.y, v.x)) AS n_voxels,
       count(*) - count(DISTINCT (v.z, v.y, v.x)) AS n_repeated,
       count(*) FILTER (WHERE v.counts IS NULL) AS n_null,
       count(*) FILTER (WHERE v.counts IS NOT NULL AND len(v.counts) <> f.size_c) AS n_bad_length,
       any_value(CAST(f.size_z AS BIGINT) * f.size_y * f.size_x) AS expected,
       coalesce(any_value(CAST(f.size_z AS BIGINT) * f.size_y * f.size_x) = count(DISTINCT (v.z, v.y, v.x))
                AND count(*) FILTER (WHERE v.counts IS NULL) = 0
                AND count(*) FILTER (WHERE v.counts IS NOT NULL AND len(v.counts) <> f.size_c) = 0, FALSE) AS complete
FROM raw_voxels v LEFT JOIN image_files f ON f.image_id = v.image_id
GROUP BY v.image_id, v.t
