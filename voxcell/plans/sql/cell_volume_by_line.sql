SELECT m.CellLineId, count(*) AS n,
       quantile_cont(s.cell_volume, 0.5) AS p50_volume, quantile_cont(s.cell_volume, 0.95) AS p95_volume,
       avg(s.nuc_volume / s.cell_volume) AS mean_nuc_ratio
FROM shapes s JOIN manifest m ON m.CellId = s.CellId
WHERE s.cell_volume > 0
GROUP BY m.CellLineId
