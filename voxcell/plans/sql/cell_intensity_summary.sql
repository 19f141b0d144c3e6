SELECT CellId,
       avg(CASE WHEN in_nucleus THEN dna END) AS dna_mean,
       median(CASE WHEN in_nucleus THEN dna END) AS dna_median,
       min(CASE WHEN in_nucleus THEN dna END) AS dna_min, max(CASE WHEN in_nucleus THEN dna END) AS dna_max,
       coalesce(sum(CASE WHEN in_nucleus THEN dna END), 0) AS dna_sum,
       stddev_pop(CASE WHEN in_nucleus THEN dna END) AS dna_std,
       avg(CASE WHEN in_membrane THEN membrane END) AS cell_mean,
       median(CASE WHEN in_membrane THEN membrane END) AS cell_median,
       min(CASE WHEN in_membrane THEN membrane END) AS cell_min,
       max(CASE WHEN in_membrane THEN membrane END) AS cell_max,
       coalesce(sum(CASE WHEN in_membrane THEN membrane END), 0) AS cell_sum,
       stddev_pop(CASE WHEN in_membrane THEN membrane END) AS cell_std,
       avg(CASE WHEN in_membrane THEN structure END) AS struct_mean
FROM masked GROUP BY CellId
