SELECT concat_ws('_', record_id, lead_name, t) AS sample_id, if(isfinite(v), v, NULL)::DOUBLE AS sample_value
FROM (
    SELECT record_id, lead_name, unnest(range(len(samples))) AS t, unnest(samples) AS v
    FROM (SELECT DISTINCT * FROM ecg_leads WHERE origin = 'digitized')
)
