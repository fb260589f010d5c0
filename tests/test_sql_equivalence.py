"""Every query with an exact definition matches its DuckDB statement on the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from wxlake.plans import arrivals, catalog, climate, increments, models, pages, pipelines, quality, rainfall, records, refresh, reports, steps

CASES = [
    (reports.run_yearly_temperature, reports.YEARLY_TEMPERATURE_SQL),
    (reports.run_sql_over_views, reports.YEARLY_TEMPERATURE_SQL),
    (reports.run_coverage_counts, reports.COVERAGE_COUNTS_SQL),
    (reports.run_coverage_top, reports.COVERAGE_TOP_SQL),
    (reports.run_preview_ordered, reports.PREVIEW_ORDERED_SQL),
    (climate.run_element_inventory, climate.ELEMENT_INVENTORY_SQL),
    (climate.run_country_year_summary, climate.COUNTRY_YEAR_SUMMARY_SQL),
    (climate.run_monthly_station_climate, climate.MONTHLY_STATION_CLIMATE_SQL),
    (climate.run_daily_range_pivot, climate.DAILY_RANGE_PIVOT_SQL),
    (climate.run_station_completeness, climate.STATION_COMPLETENESS_SQL),
    (climate.run_data_gaps, climate.DATA_GAPS_SQL),
    (climate.run_heat_spells, climate.HEAT_SPELLS_SQL),
    (climate.run_record_highs, climate.RECORD_HIGHS_SQL),
    (climate.run_rolling_precip_7d, climate.ROLLING_PRECIP_7D_SQL),
    (climate.run_temperature_anomaly, climate.TEMPERATURE_ANOMALY_SQL),
    (climate.run_yearly_precip_totals, climate.YEARLY_PRECIP_TOTALS_SQL),
    (climate.run_frost_days, climate.FROST_DAYS_SQL),
    (climate.run_growing_degree_days, climate.GROWING_DEGREE_DAYS_SQL),
    (climate.run_climate_normals, climate.CLIMATE_NORMALS_SQL),
    (climate.run_tavg_fill_from_extremes, climate.TAVG_FILL_FROM_EXTREMES_SQL),
    (climate.run_country_daily_mean, climate.COUNTRY_DAILY_MEAN_SQL),
    (climate.run_snow_season, climate.SNOW_SEASON_SQL),
    (climate.run_wind_direction_counts, climate.WIND_DIRECTION_COUNTS_SQL),
    (climate.run_warmest_station_per_country, climate.WARMEST_STATION_PER_COUNTRY_SQL),
    (climate.run_hottest_days_top10, climate.HOTTEST_DAYS_TOP10_SQL),
    (climate.run_station_trend, climate.STATION_TREND_SQL),
    (quality.run_validate_readings, quality.VALIDATE_READINGS_SQL),
    (quality.run_quarantine_bad_lines, quality.QUARANTINE_BAD_LINES_SQL),
    (quality.run_dedupe_exact_rows, quality.DEDUPE_EXACT_ROWS_SQL),
    (quality.run_latest_reading_version, quality.LATEST_READING_VERSION_SQL),
    (quality.run_orphan_readings, quality.ORPHAN_READINGS_SQL),
    (quality.run_inconsistent_extremes, quality.INCONSISTENT_EXTREMES_SQL),
    (quality.run_outlier_readings, quality.OUTLIER_READINGS_SQL),
    (quality.run_qflag_rates, quality.QFLAG_RATES_SQL),
    (quality.run_source_flag_mix, quality.SOURCE_FLAG_MIX_SQL),
    (quality.run_obs_time_profile, quality.OBS_TIME_PROFILE_SQL),
    (quality.run_publish_latency, quality.PUBLISH_LATENCY_SQL),
    (quality.run_enrich_readings, quality.ENRICH_READINGS_SQL),
    (catalog.run_station_catalog_diff, catalog.STATION_CATALOG_DIFF_SQL),
    (catalog.run_station_history, catalog.STATION_HISTORY_SQL),
    (catalog.run_nearest_station, catalog.NEAREST_STATION_SQL),
    (catalog.run_grid_cell_means, catalog.GRID_CELL_MEANS_SQL),
    (catalog.run_station_density, catalog.STATION_DENSITY_SQL),
    (catalog.run_station_last_report, catalog.STATION_LAST_REPORT_SQL),
    (catalog.run_idw_daily_grid, catalog.IDW_DAILY_GRID_SQL),
    (models.run_precip_markov_chain, models.PRECIP_MARKOV_CHAIN_SQL),
    (models.run_tavg_gap_interpolation, models.TAVG_GAP_INTERPOLATION_SQL),
    (models.run_tavg_regressor, models.TAVG_REGRESSOR_SQL),
    (increments.run_incremental_load, increments.INCREMENTAL_LOAD_SQL),
    (pipelines.run_ingest_year, pipelines.INGEST_YEAR_SQL),
    (pipelines.run_csv_to_parquet, pipelines.CSV_TO_PARQUET_SQL),
    (pipelines.run_backfill_years, pipelines.BACKFILL_YEARS_SQL),
    (pipelines.run_backfill_restart, pipelines.BACKFILL_YEARS_SQL),
    (pipelines.run_scan_csv_raw, pipelines.SCAN_CSV_RAW_SQL),
    (pipelines.run_load_stations, pipelines.LOAD_STATIONS_SQL),
    (pipelines.run_load_country_table, pipelines.LOAD_COUNTRY_TABLE_SQL),
    (pipelines.run_append_country_twice, pipelines.APPEND_COUNTRY_TWICE_SQL),
    (pipelines.run_export_csv_gzip, pipelines.EXPORT_CSV_GZIP_SQL),
    (pipelines.run_publish_yearly_reports, pipelines.PUBLISH_YEARLY_REPORTS_SQL),
    (refresh.run_full_refresh, refresh.FULL_REFRESH_SQL),
    (arrivals.run_refresh_changed_reports, arrivals.REFRESH_CHANGED_REPORTS_SQL),
    (pages.run_numbered_pages, pages.NUMBERED_PAGES_SQL),
    (records.run_station_records, records.STATION_RECORDS_SQL),
    (rainfall.run_rainfall_return_levels, rainfall.RETURN_LEVELS_SQL),
    (steps.run_scan_fixed_width, steps.SCAN_FIXED_WIDTH_SQL),
    (steps.run_country_code, steps.COUNTRY_CODE_SQL),
    (steps.run_filter_element, steps.FILTER_ELEMENT_SQL),
    (steps.run_join_stations, steps.JOIN_STATIONS_SQL),
    (steps.run_parse_dates, steps.PARSE_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_sql_statement(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)


def test_upsert_matches_latest_versions(spark, tiny_dir):
    assert_same_rows(increments.run_upsert_readings(spark, tiny_dir), duck(tiny_dir), increments.UPSERT_READINGS_SQL)
