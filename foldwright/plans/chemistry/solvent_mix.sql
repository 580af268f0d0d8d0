WITH solvents AS (
    SELECT solvent_name, list_transform(descriptors, lambda v: if(isfinite(v), v, 0)) AS d
    FROM molecule_records
    WHERE family = 'solvent'
    QUALIFY row_number() OVER (PARTITION BY solvent_name ORDER BY record_id) = 1
),
runs AS (
    SELECT run_id, a.solvent_name IS NOT NULL AS known_a, b.solvent_name IS NOT NULL AS known_b,
        if(isfinite(solvent_b_pct), solvent_b_pct, 0) / 100 AS f,
        list_transform(range(1, 33), lambda i: [coalesce(a.d[i], 0), coalesce(b.d[i], 0)]) AS pairs
    FROM reaction_runs
    LEFT JOIN solvents a ON a.solvent_name = solvent_a_name
    LEFT JOIN solvents b ON b.solvent_name = solvent_b_name
)
SELECT run_id, known_a, known_b, list_transform(pairs, lambda v: v[1] * (1 - f) + v[2] * f) AS mix_mean,
    list_transform(pairs, lambda v: (v[1] - v[2]) * f) AS mix_gap,
    list_transform(pairs, lambda v: v[1] * v[2] * f) AS mix_product
FROM runs
