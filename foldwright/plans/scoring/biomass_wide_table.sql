SELECT item_id, model_name, count(*) AS n_rows,
    avg(pred) FILTER (target_name = 'green') AS green, avg(pred) FILTER (target_name = 'dead') AS dead,
    avg(pred) FILTER (target_name = 'clover') AS clover, avg(pred) FILTER (target_name = 'gdm') AS gdm,
    avg(pred) FILTER (target_name = 'total') AS total
FROM model_outputs
WHERE task = 'biomass' AND target_name IN ('green', 'dead', 'clover', 'gdm', 'total') AND isfinite(pred)
GROUP BY 1, 2
