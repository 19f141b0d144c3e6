-- Intermediate tables shared by the reference queries (DuckDB dialect).
-- Input tables are views named cell_records, cell_lines, image_files,
-- raw_voxels, label_voxels and output_files.
records_in_order AS (
    SELECT *, row_number() OVER () AS _rn FROM cell_records
),
manifest AS (
    SELECT r.CellId, r.CellIndex, r.FOVId, CAST(r.CellLineId AS INTEGER) AS CellLineId,
           coalesce(r.AlignedImageReadPath, r.SourceReadPath) AS SourceReadPath,
           r.AlignedImageReadPath, r.NucleusSegmentationReadPath, r.MembraneSegmentationReadPath,
           r.ChannelNumber405 AS ChannelIndexDNA, r.ChannelNumber638 AS ChannelIndexMembrane,
           r.ChannelNumberStruct AS ChannelIndexStructure,
           r.ChannelNumberBrightfield AS ChannelIndexBrightfield,
           r.NucleusSegmentationChannelIndex AS ChannelIndexNucleusSegmentation,
           r.MembraneSegmentationChannelIndex AS ChannelIndexMembraneSegmentation,
           r.PlateId, r.WellName, r.FOVImageDate, r.ExportedAt,
           l.CellLineName, l.StructureName, l.ProteinName
    FROM records_in_order r LEFT JOIN cell_lines l ON l.CellLineId = r.CellLineId
    QUALIFY row_number() OVER (PARTITION BY r.CellId ORDER BY r._rn) = 1
),
manifest_text AS (
    SELECT FOVId, unnest([
            {'column_name': 'CellLineId', 'value': CAST(CellLineId AS VARCHAR)},
            {'column_name': 'SourceReadPath', 'value': CAST(SourceReadPath AS VARCHAR)},
            {'column_name': 'AlignedImageReadPath', 'value': CAST(AlignedImageReadPath AS VARCHAR)},
            {'column_name': 'NucleusSegmentationReadPath', 'value': CAST(NucleusSegmentationReadPath AS VARCHAR)},
            {'column_name': 'MembraneSegmentationReadPath', 'value': CAST(MembraneSegmentationReadPath AS VARCHAR)},
            {'column_name': 'ChannelIndexDNA', 'value': CAST(ChannelIndexDNA AS VARCHAR)},
            {'column_name': 'ChannelIndexMembrane', 'value': CAST(ChannelIndexMembrane AS VARCHAR)},
            {'column_name': 'ChannelIndexStructure', 'value': CAST(ChannelIndexStructure AS VARCHAR)},
            {'column_name': 'ChannelIndexBrightfield', 'value': CAST(ChannelIndexBrightfield AS VARCHAR)},
            {'column_name': 'ChannelIndexNucleusSegmentation', 'value': CAST(ChannelIndexNucleusSegmentation AS VARCHAR)},
            {'column_name': 'ChannelIndexMembraneSegmentation', 'value': CAST(ChannelIndexMembraneSegmentation AS VARCHAR)},
            {'column_name': 'PlateId', 'value': CAST(PlateId AS VARCHAR)},
            {'column_name': 'WellName', 'value': CAST(WellName AS VARCHAR)},
            {'column_name': 'FOVImageDate', 'value': CAST(FOVImageDate AS VARCHAR)},
            {'column_name': 'ExportedAt', 'value': CAST(ExportedAt AS VARCHAR)},
            {'column_name': 'CellLineName', 'value': CAST(CellLineName AS VARCHAR)},
            {'column_name': 'StructureName', 'value': CAST(StructureName AS VARCHAR)},
            {'column_name': 'ProteinName', 'value': CAST(ProteinName AS VARCHAR)}], recursive := true)
    FROM manifest WHERE FOVId IS NOT NULL
),
violations AS (
    SELECT FOVId, column_name,
           count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM manifest_text
    GROUP BY FOVId, column_name
    HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
),
fovs AS (
    SELECT FOVId, any_value(SourceReadPath) AS SourceReadPath,
           any_value(NucleusSegmentationReadPath) AS NucleusSegmentationReadPath,
           any_value(MembraneSegmentationReadPath) AS MembraneSegmentationReadPath,
           any_value(ChannelIndexDNA) AS ChannelIndexDNA,
           any_value(ChannelIndexMembrane) AS ChannelIndexMembrane,
           any_value(ChannelIndexStructure) AS ChannelIndexStructure,
           any_value(ChannelIndexBrightfield) AS ChannelIndexBrightfield,
           any_value(ChannelIndexNucleusSegmentation) AS ChannelIndexNucleusSegmentation,
           any_value(ChannelIndexMembraneSegmentation) AS ChannelIndexMembraneSegmentation,
           any_value(PlateId) AS PlateId, any_value(WellName) AS WellName,
           any_value(FOVImageDate) AS FOVImageDate, any_value(CellLineId) AS CellLineId,
           count(DISTINCT CellId) AS n_cells
    FROM manifest
    WHERE FOVId IS NOT NULL AND FOVId NOT IN (SELECT FOVId FROM violations)
    GROUP BY FOVId
),
membrane_labels_present AS (
    SELECT DISTINCT p.path, p.channel, lv.labels[p.channel + 1] AS label
    FROM (SELECT DISTINCT MembraneSegmentationReadPath AS path,
                 ChannelIndexMembraneSegmentation AS channel
          FROM manifest WHERE ChannelIndexMembraneSegmentation >= 0) p
    JOIN image_files f ON f.path = p.path
    JOIN label_voxels lv ON lv.image_id = f.image_id
    WHERE lv.labels[p.channel + 1] > 0
),
quarantine AS (
    SELECT * FROM (
        SELECT m.CellId, CASE
            WHEN m.FOVId IS NULL THEN 'null_fov'
            WHEN m.CellIndex IS NULL THEN 'null_index'
            WHEN m.CellIndex = 0 THEN 'zero_index'
            WHEN m.FOVId IN (SELECT FOVId FROM violations) THEN 'fov_inconsistent'
            WHEN NOT EXISTS (SELECT 1 FROM image_files f
                             WHERE f.path = m.MembraneSegmentationReadPath) THEN 'missing_segmentation'
            WHEN NOT EXISTS (SELECT 1 FROM membrane_labels_present p
                             WHERE p.path = m.MembraneSegmentationReadPath
                               AND p.channel = m.ChannelIndexMembraneSegmentation
                               AND p.label = m.CellIndex) THEN 'label_absent'
            END AS reason
        FROM manifest m)
    WHERE reason IS NOT NULL
),
cells AS (
    SELECT * FROM manifest WHERE CellId NOT IN (SELECT CellId FROM quarantine)
),
t0_stats AS (
    SELECT v.image_id, count(DISTINCT (v.z, v.y, v.x)) AS n_voxels,
           sum(CASE WHEN v.counts IS NULL THEN 1 ELSE 0 END) AS n_null,
           sum(CASE WHEN v.counts IS NOT NULL AND len(v.counts) <> f.size_c THEN 1 ELSE 0 END) AS n_bad
    FROM raw_voxels v LEFT JOIN image_files f ON f.image_id = v.image_id
    WHERE v.t = 0
    GROUP BY v.image_id
),
fov_files AS (
    SELECT fv.*, r.image_id AS raw_id, r.size_c AS raw_c, r.size_z AS raw_z, r.size_y AS raw_y,
           r.size_x AS raw_x, n.image_id AS nuc_id, n.size_c AS nuc_c, n.size_z AS nuc_z,
           n.size_y AS nuc_y, n.size_x AS nuc_x, mm.image_id AS mem_id, mm.size_c AS mem_c,
           mm.size_z AS mem_z, mm.size_y AS mem_y, mm.size_x AS mem_x
    FROM fovs fv
    LEFT JOIN image_files r ON r.path = fv.SourceReadPath
    LEFT JOIN image_files n ON n.path = fv.NucleusSegmentationReadPath
    LEFT JOIN image_files mm ON mm.path = fv.MembraneSegmentationReadPath
),
image_errors AS (
    SELECT * FROM (
        SELECT ff.FOVId, CASE
            WHEN ff.raw_id IS NULL OR ff.nuc_id IS NULL OR ff.mem_id IS NULL THEN 'no_image_file'
            WHEN s.image_id IS NULL THEN 'no_voxels'
            WHEN s.n_null > 0 OR s.n_bad > 0 THEN 'corrupt'
            WHEN s.n_voxels <> CAST(ff.raw_z AS BIGINT) * ff.raw_y * ff.raw_x THEN 'incomplete'
            WHEN coalesce(ff.ChannelIndexDNA NOT BETWEEN 0 AND ff.raw_c - 1, TRUE)
              OR coalesce(ff.ChannelIndexMembrane NOT BETWEEN 0 AND ff.raw_c - 1, TRUE)
              OR coalesce(ff.ChannelIndexStructure NOT BETWEEN 0 AND ff.raw_c - 1, TRUE)
              OR coalesce(ff.ChannelIndexBrightfield NOT BETWEEN 0 AND ff.raw_c - 1, TRUE)
              THEN 'channel_out_of_range'
            WHEN coalesce(ff.ChannelIndexNucleusSegmentation NOT BETWEEN 0 AND ff.nuc_c - 1, TRUE)
              OR coalesce(ff.ChannelIndexMembraneSegmentation NOT BETWEEN 0 AND ff.mem_c - 1, TRUE)
              THEN 'segmentation_channel_out_of_range'
            END AS reason
        FROM fov_files ff LEFT JOIN t0_stats s ON s.image_id = ff.raw_id)
    WHERE reason IS NOT NULL
),
selected AS (
    SELECT ff.FOVId, v.z, v.y, v.x,
           max(v.counts[ff.ChannelIndexDNA + 1]) AS dna,
           max(v.counts[ff.ChannelIndexMembrane + 1]) AS membrane,
           max(v.counts[ff.ChannelIndexStructure + 1]) AS structure,
           max(v.counts[ff.ChannelIndexBrightfield + 1]) AS brightfield
    FROM fov_files ff JOIN raw_voxels v ON v.image_id = ff.raw_id AND v.t = 0
    WHERE ff.FOVId NOT IN (SELECT FOVId FROM image_errors)
    GROUP BY ff.FOVId, v.z, v.y, v.x
),
same_grid AS (
    SELECT FOVId FROM fov_files
    WHERE nuc_z = raw_z AND nuc_y = raw_y AND nuc_x = raw_x
      AND mem_z = raw_z AND mem_y = raw_y AND mem_x = raw_x
),
fov_labels AS (
    SELECT FOVId, z, y, x, coalesce(max(nuc), 0) AS nuc, coalesce(max(mem), 0) AS mem
    FROM (
        SELECT ff.FOVId, lv.z, lv.y, lv.x,
               coalesce(CASE WHEN ff.ChannelIndexNucleusSegmentation >= 0
                             THEN lv.labels[ff.ChannelIndexNucleusSegmentation + 1] END, 0) AS nuc,
               NULL::INTEGER AS mem
        FROM fov_files ff JOIN label_voxels lv ON lv.image_id = ff.nuc_id
        UNION ALL
        SELECT ff.FOVId, lv.z, lv.y, lv.x, NULL::INTEGER AS nuc,
               coalesce(CASE WHEN ff.ChannelIndexMembraneSegmentation >= 0
                             THEN lv.labels[ff.ChannelIndexMembraneSegmentation + 1] END, 0) AS mem
        FROM fov_files ff JOIN label_voxels lv ON lv.image_id = ff.mem_id)
    GROUP BY FOVId, z, y, x
),
stacked AS (
    SELECT s.FOVId, s.z, s.y, s.x, coalesce(l.nuc, 0) AS nucleus_segmentation,
           coalesce(l.mem, 0) AS membrane_segmentation, s.dna, s.membrane, s.structure, s.brightfield
    FROM selected s
    JOIN same_grid g ON g.FOVId = s.FOVId
    LEFT JOIN fov_labels l ON l.FOVId = s.FOVId AND l.z = s.z AND l.y = s.y AND l.x = s.x
),
cell_voxels AS (
    SELECT CellId, FOVId, z, y, x, bool_or(role = 'n') AS in_nucleus, bool_or(role = 'm') AS in_membrane
    FROM (
        SELECT c.CellId, c.FOVId, lv.z, lv.y, lv.x, 'n' AS role
        FROM cells c JOIN image_files f ON f.path = c.NucleusSegmentationReadPath
        JOIN label_voxels lv ON lv.image_id = f.image_id
        WHERE c.ChannelIndexNucleusSegmentation >= 0
          AND lv.labels[c.ChannelIndexNucleusSegmentation + 1] = c.CellIndex
        UNION ALL
        SELECT c.CellId, c.FOVId, lv.z, lv.y, lv.x, 'm' AS role
        FROM cells c JOIN image_files f ON f.path = c.MembraneSegmentationReadPath
        JOIN label_voxels lv ON lv.image_id = f.image_id
        WHERE c.ChannelIndexMembraneSegmentation >= 0
          AND lv.labels[c.ChannelIndexMembraneSegmentation + 1] = c.CellIndex)
    GROUP BY CellId, FOVId, z, y, x
),
masked AS (
    SELECT cv.CellId, cv.FOVId, cv.z, cv.y, cv.x, cv.in_nucleus, cv.in_membrane,
           CASE WHEN cv.in_nucleus THEN s.dna ELSE 0 END AS dna,
           CASE WHEN cv.in_membrane THEN s.membrane ELSE 0 END AS membrane,
           CASE WHEN cv.in_membrane THEN s.structure ELSE 0 END AS structure,
           CASE WHEN cv.in_membrane THEN s.brightfield ELSE 0 END AS brightfield
    FROM cell_voxels cv
    JOIN same_grid g ON g.FOVId = cv.FOVId
    JOIN selected s ON s.FOVId = cv.FOVId AND s.z = cv.z AND s.y = cv.y AND s.x = cv.x
),
ceiling_starts AS (
    SELECT CellId, top, nuc_z, CAST(floor((nuc_z + top) / 2) AS INTEGER) AS start FROM (
        SELECT CellId, max(CASE WHEN in_membrane THEN z END) AS top,
               avg(CASE WHEN in_nucleus THEN z END) AS nuc_z
        FROM cell_voxels GROUP BY CellId)
    WHERE top IS NOT NULL AND nuc_z IS NOT NULL
),
membrane_heights AS (
    SELECT c.CellId, any_value(f.size_z) AS size_z
    FROM cells c JOIN image_files f ON f.path = c.MembraneSegmentationReadPath
    GROUP BY c.CellId
),
raised_7 AS (
    SELECT CellId, z, y, x, NOT bool_or(orig) AS added FROM (
        SELECT CellId, z, y, x, TRUE AS orig FROM cell_voxels WHERE in_membrane
        UNION ALL
        SELECT cv.CellId, g.z, cv.y, cv.x, FALSE AS orig
        FROM cell_voxels cv
        JOIN ceiling_starts s ON s.CellId = cv.CellId
        LEFT JOIN membrane_heights h ON h.CellId = cv.CellId,
        LATERAL (SELECT unnest(range(cv.z, least(cv.z + 6, coalesce(h.size_z - 1, cv.z + 6)) + 1)) AS z) g
        WHERE cv.in_membrane AND cv.z >= s.start)
    GROUP BY CellId, z, y, x
),
mask_voxels AS (
    SELECT CellId, 'nuc' AS mask, z, y, x FROM cell_voxels WHERE in_nucleus
    UNION ALL
    SELECT CellId, 'cell' AS mask, z, y, x FROM cell_voxels WHERE in_membrane
),
mask_faces AS (
    SELECT m.CellId, m.mask, count(*) AS volume,
           6 * count(*) - 2 * (
               sum(CASE WHEN EXISTS (SELECT 1 FROM mask_voxels o WHERE o.CellId = m.CellId AND o.mask = m.mask
                                     AND o.z = m.z + 1 AND o.y = m.y AND o.x = m.x) THEN 1 ELSE 0 END)
             + sum(CASE WHEN EXISTS (SELECT 1 FROM mask_voxels o WHERE o.CellId = m.CellId AND o.mask = m.mask
                                     AND o.z = m.z AND o.y = m.y + 1 AND o.x = m.x) THEN 1 ELSE 0 END)
             + sum(CASE WHEN EXISTS (SELECT 1 FROM mask_voxels o WHERE o.CellId = m.CellId AND o.mask = m.mask
                                     AND o.z = m.z AND o.y = m.y AND o.x = m.x + 1) THEN 1 ELSE 0 END)) AS faces
    FROM mask_voxels m GROUP BY m.CellId, m.mask
),
shapes AS (
    SELECT c.CellId,
           coalesce(n.volume, 0) AS nuc_volume, coalesce(n.faces, 0) AS nuc_faces,
           CASE WHEN n.volume > 0 THEN pow(pi(), 1.0 / 3) * pow(6.0 * n.volume, 2.0 / 3) / n.faces END AS nuc_sphericity,
           coalesce(m.volume, 0) AS cell_volume, coalesce(m.faces, 0) AS cell_faces,
           CASE WHEN m.volume > 0 THEN pow(pi(), 1.0 / 3) * pow(6.0 * m.volume, 2.0 / 3) / m.faces END AS cell_sphericity
    FROM (SELECT DISTINCT CellId FROM cell_voxels) c
    LEFT JOIN mask_faces n ON n.CellId = c.CellId AND n.mask = 'nuc'
    LEFT JOIN mask_faces m ON m.CellId = c.CellId AND m.mask = 'cell'
),
run_dir AS (
    SELECT min(nullif(regexp_extract(path,
        '^(.*?)/(standardized_fovs|cell_features|cell_images_3d|cell_images_2d_all_proj|cell_images_2d_yx_proj|diagnostic_sheets)/', 1), '')) AS out_dir
    FROM output_files
),
sheet_groups AS (
    SELECT 'FOVId' AS column_name, CAST(FOVId AS VARCHAR) AS value, CellId,
           row_number() OVER (PARTITION BY FOVId ORDER BY CellId) - 1 AS k
    FROM (SELECT DISTINCT FOVId, CellId FROM cells WHERE FOVId IS NOT NULL)
),
sheet_cells AS (
    SELECT column_name, value, CellId, CAST(k // 200 + 1 AS INTEGER) AS page,
           CAST(k % 200 AS INTEGER) AS slot
    FROM sheet_groups
)
