SELECT t.column_name, t.value, t.CellId, t.page,
       'CellId: ' || t.CellId || ', ' || chr(10) || ' cell_volume: ' || coalesce(CAST(s.cell_volume AS VARCHAR), 'None') AS caption,
       7 * n_cols AS fig_width, 5 * (n_cols + 1) AS fig_height
FROM (SELECT *, CAST(floor(sqrt(count(*) OVER (PARTITION BY column_name, value, page)) + 0.5) AS INTEGER) AS n_cols
      FROM sheet_cells) t
LEFT JOIN shapes s ON s.CellId = t.CellId
