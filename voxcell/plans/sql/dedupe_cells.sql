SELECT CellId, ExportedAt, StructureSegmentationAlgorithmVersion,
       * EXCLUDE (CellId, ExportedAt, StructureSegmentationAlgorithmVersion, _rn)
FROM records_in_order
QUALIFY row_number() OVER (PARTITION BY CellId ORDER BY _rn) = 1
