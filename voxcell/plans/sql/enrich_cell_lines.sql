SELECT r.CellId, r.CellLineId, l.CellLineName, l.StructureName, l.ProteinName,
       r.* EXCLUDE (CellId, CellLineId)
FROM cell_records r LEFT JOIN cell_lines l ON l.CellLineId = r.CellLineId
