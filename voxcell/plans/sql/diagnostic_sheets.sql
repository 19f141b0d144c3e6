SELECT column_name, value, page, count(*) AS n_cells,
       'diagnostic_sheets/' || column_name || '_' || replace(value, ' ', '-') || '_' || CAST(page AS VARCHAR) || '.png' AS DiagnosticSheetPath
FROM sheet_cells GROUP BY column_name, value, page
