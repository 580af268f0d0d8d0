WITH settings AS (
    SELECT run_id, nullif(if(isfinite(temperature), temperature, NULL) + 273.15, 0) AS k,
        if(isfinite(residence_time), residence_time, NULL) AS t,
        if(isfinite(solvent_b_pct), solvent_b_pct, 0) / 100 AS f, 1 - f AS g
    FROM reaction_runs
),
terms AS (
    SELECT run_id, 1 / k AS inv_temp, if(t + 1e-10 > 0, ln(t + 1e-10), NULL) AS ln_time, f AS fraction_b,
        exp(-5000 / k) AS rate_factor, t * rate_factor AS extent,
        exp(-0.5 / (8.617e-5 * k)) AS boltzmann_05, exp(-1 / (8.617e-5 * k)) AS boltzmann_10,
        exp(-1.5 / (8.617e-5 * k)) AS boltzmann_15, exp(-2 / (8.617e-5 * k)) AS boltzmann_20,
        if(f > -1 AND g > -1, -8.314 * (g * ln(1 + g) + f * ln(1 + f)), NULL) AS mixing_term,
        f * g * (4 * f * g - 1) AS excess_mix, if(t > -1, 1000 / k - ln(1 + t), NULL) AS pseudo_gibbs,
        inv_temp ** 2 AS inv_temp_sq, ln_time ** 2 AS ln_time_sq, f * f AS fraction_b_sq,
        inv_temp * ln_time AS inv_temp_x_ln_time, inv_temp * f AS inv_temp_x_fraction_b,
        ln_time * f AS ln_time_x_fraction_b
    FROM settings
)
SELECT run_id, if(isfinite(COLUMNS(* EXCLUDE (run_id))), COLUMNS(* EXCLUDE (run_id)), NULL) FROM terms
