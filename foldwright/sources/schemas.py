"""Explicit schemas for CSV and streaming sources, which do not carry type information."""

ORDERS_SCHEMA = """
    o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
    o_orderpriority string
"""
LINEITEM_SCHEMA = """
    l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
    l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
    l_shipdate timestamp_ntz
"""
CUSTOMER_SCHEMA = "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
ORDER_REVIEWS_SCHEMA = """
    review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string,
    review_creation_date string, review_answer_timestamp timestamp_ntz
"""
MARKET_BARS_SCHEMA = """
    symbol string, bar_time timestamp_ntz, received_at timestamp_ntz, close_price double, high_price double,
    low_price double, volume double, vix_close double, dxy_close double, tnx_close double, vendor_forecast double
"""
LOAN_APPLICATIONS_SCHEMA = """
    loan_id bigint, annual_income double, debt_to_income_ratio double, credit_score double, loan_amount double,
    interest_rate double, gender string, marital_status string, education_level string, employment_status string,
    loan_purpose string, grade_subgrade string, loan_paid_back int
"""
HOUSE_RECORDS_SCHEMA = """
    house_id bigint, neighborhood string, ms_zoning string, utilities string, kitchen_qual string, bsmt_qual string,
    garage_type string, pool_qc string, lot_frontage double, lot_area int, overall_qual int, overall_cond int,
    year_built int, year_remod_add int, yr_sold int, total_bsmt_sf int, first_flr_sf int, second_flr_sf int,
    gr_liv_area int, full_bath int, half_bath int, bsmt_full_bath int, bsmt_half_bath int, tot_rms_abv_grd int,
    fireplaces int, garage_area int, open_porch_sf int, wood_deck_sf int, pool_area int, sale_price double
"""
POLYMER_RECORDS_SCHEMA = "record_id bigint, smiles string, density double, tc double, tg double, rg double, ffv double"
TABLET_TEXTS_SCHEMA = "text_id bigint, catalog_label string, transliteration string, translated_text string"
PUBLICATION_PAGES_SCHEMA = "pdf_name string, page_no int, page_text string"
TRACKING_INPUT_SCHEMA = """
    game_id bigint, play_id bigint, player_id bigint, frame_id int, player_height string, player_weight string,
    player_side string, player_role string, x double, y double, s double, a double, o double, dir double,
    ball_land_x double, ball_land_y double
"""
TRACKING_OUTPUT_SCHEMA = (
    "game_id bigint, play_id bigint, player_id bigint, frame_id int, x double, y double"
)
