SELECT fv.FOVId, 0.10833333333333332::DOUBLE AS current_x, 0.10833333333333332::DOUBLE AS current_y,
       0.29::DOUBLE AS current_z,
       0.10833333333333332::DOUBLE / 0.29::DOUBLE AS scale_x,
       0.10833333333333332::DOUBLE / 0.29::DOUBLE AS scale_y,
       0.29::DOUBLE / 0.29::DOUBLE AS scale_z,
       CAST(greatest(1, round_even(f.size_z * (0.29::DOUBLE / 0.29::DOUBLE), 0)) AS INTEGER) AS out_z,
       CAST(greatest(1, round_even(f.size_y * (0.10833333333333332::DOUBLE / 0.29::DOUBLE), 0)) AS INTEGER) AS out_y,
       CAST(greatest(1, round_even(f.size_x * (0.10833333333333332::DOUBLE / 0.29::DOUBLE), 0)) AS INTEGER) AS out_x
FROM fovs fv JOIN image_files f ON f.path = fv.SourceReadPath
