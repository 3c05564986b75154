"""DuckDB statements stating what the housing jobs return, for tests."""

_NUMERIC = (
    "home_id", "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built", "first_flr_sf",
    "second_flr_sf", "gr_liv_area", "full_bath", "bedroom_abv_gr", "tot_rms_abv_grd", "fireplaces",
    "garage_cars", "garage_area", "sale_price",
)

HOME_COMPLETE_NUMERIC_ROWS_SQL = (
    f"SELECT {', '.join(_NUMERIC)} FROM homes WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _NUMERIC)
    + " AND NOT isnan(lot_frontage) AND NOT isnan(sale_price)"
)

HOME_TRAIN_TEST_SPLIT_SQL = f"""
WITH complete AS ({HOME_COMPLETE_NUMERIC_ROWS_SQL})
SELECT home_id,
       row_number() OVER (ORDER BY md5('42:' || CAST(home_id AS VARCHAR)), home_id)
         <= ceil(count(*) OVER () * 0.2) AS is_test
FROM complete
"""
