SELECT DISTINCT CellId, 'CellID: ' || CAST(CellId AS VARCHAR) AS caption FROM sheet_cells
