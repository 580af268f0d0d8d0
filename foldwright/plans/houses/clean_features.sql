WITH houses AS (SELECT * REPLACE (if(isfinite(lot_frontage), lot_frontage, NULL) AS lot_frontage) FROM house_records),
priced AS (SELECT * FROM houses WHERE isfinite(sale_price) AND sale_price > 0),
medians AS (SELECT median(COLUMNS('_(frontage|area|sf|bath|grd)$|^(overall|year|yr)_')) FROM priced),
levels AS (
    SELECT feature, level
    FROM priced UNPIVOT (level FOR feature IN (neighborhood, ms_zoning, kitchen_qual))
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level) = 1
),
modes AS (SELECT map(list(feature), list(level)) AS commonest FROM levels),
frontages AS (SELECT neighborhood, median(lot_frontage) AS frontage FROM priced GROUP BY 1)
SELECT house_id,
    coalesce(h.neighborhood, commonest['neighborhood']) AS neighborhood,
    coalesce(ms_zoning, commonest['ms_zoning']) AS ms_zoning,
    coalesce(kitchen_qual, commonest['kitchen_qual']) AS kitchen_qual,
    coalesce(pool_qc, 'None') AS pool_qc, coalesce(garage_type, 'None') AS garage_type,
    coalesce(bsmt_qual, 'None') AS bsmt_qual,
    coalesce(h.lot_frontage, frontage, m.lot_frontage) AS lot_frontage,
    coalesce(h.lot_area, m.lot_area) AS lot_area, coalesce(h.garage_area, 0)::DOUBLE AS garage_area,
    coalesce(h.total_bsmt_sf, 0) + coalesce(h.first_flr_sf, m.first_flr_sf)
        + coalesce(h.second_flr_sf, m.second_flr_sf) AS total_sf,
    coalesce(h.full_bath, m.full_bath) + coalesce(h.bsmt_full_bath, 0)
        + (coalesce(h.half_bath, m.half_bath) + coalesce(h.bsmt_half_bath, 0)) / 2 AS total_bath,
    coalesce(h.yr_sold, m.yr_sold) - coalesce(h.year_built, m.year_built) AS house_age,
    coalesce(h.overall_qual, m.overall_qual) * coalesce(h.overall_cond, m.overall_cond) AS overall_score,
    coalesce(h.gr_liv_area, m.gr_liv_area) / nullif(coalesce(h.tot_rms_abv_grd, m.tot_rms_abv_grd) + 1, 0)
        AS area_per_room,
    if(house_age <= 2, 1, 0) AS is_new
FROM houses h
LEFT JOIN frontages f ON f.neighborhood = h.neighborhood, medians m, modes
