-- Cost statistics per supplier and per assembly once all quotes have arrived.
SELECT
    column_name,
    coalesce(level, ' ') AS value,
    count(*) AS n_quotes,
    count(cost) AS n_costs,
    avg(cost) AS mean_cost,
    stddev_samp(cost) AS sdev_cost
FROM train_set UNPIVOT INCLUDE NULLS (level FOR column_name IN (supplier, tube_assembly_id))
GROUP BY ALL
