WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'road'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cells AS (
    SELECT model_name, pred - truth AS e, unnest(['speed_limit', 'curvature', 'num_lanes']) AS feature,
        unnest([road.speed_limit, road.curvature, road.num_lanes]) AS v
    FROM latest
    WHERE isfinite(truth) AND isfinite(pred)
),
fitted AS (
    SELECT *, min(v) OVER w AS low, (max(v) OVER w - low) / 4 AS width,
        if(width > 0, regr_slope(abs(e), v) OVER w, NULL) AS slope,
        if(width > 0, regr_intercept(abs(e), v) OVER w, NULL) AS intercept
    FROM cells
    WHERE isfinite(v)
    WINDOW w AS (PARTITION BY model_name, feature)
)
SELECT model_name, feature, 1 + len(list_filter([1, 2, 3], lambda k: v > low + k * width + 1e-9))::INT AS bin_no,
    count(*) AS n_rows, avg(abs(e)) AS mae, avg(e) AS mean_error,
    max(slope) AS trend_slope, max(intercept) AS trend_intercept
FROM fitted
GROUP BY 1, 2, 3
