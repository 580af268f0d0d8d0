WITH houses AS (
    SELECT *, yr_sold::DOUBLE - year_built AS age,
        nullif(coalesce(total_bsmt_sf, 0)::DOUBLE + coalesce(first_flr_sf, 0) + coalesce(second_flr_sf, 0)
            + coalesce(garage_area, 0), 0) AS built_area
    FROM house_records
)
SELECT house_id,
    coalesce(total_bsmt_sf, 0) / built_area AS total_bsmt_sf_share,
    first_flr_sf / built_area AS first_flr_sf_share,
    second_flr_sf / built_area AS second_flr_sf_share,
    coalesce(garage_area, 0) / built_area AS garage_area_share,
    if(age < 10, 1, 0) AS age_under_10,
    if(age >= 10 AND age < 30, 1, 0) AS age_10_to_29,
    if(age >= 30 AND age < 60, 1, 0) AS age_30_to_59,
    if(age >= 60, 1, 0) AS age_from_60
FROM houses
