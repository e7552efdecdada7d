"""Each job against its DuckDB reference statement, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from stationlens.plans import (census, features, feeds, jobs, model, quarterly,
                               reports, stations, subway)
from stationlens.streaming import streams
from tests.compare import assert_same_rows, duck

CASES = {
    "nyc_station_ridership": (jobs.nyc_station_ridership, subway.STATION_WEEK_RIDERSHIP_SQL),
    "nyc_busier_than_median": (jobs.nyc_busier_than_median, subway.BUSIER_THAN_MEDIAN_SQL),
    "nyc_daily_ridership": (jobs.nyc_daily_ridership, subway.DAILY_RIDERSHIP_SQL),
    "nyc_hourly_profile": (jobs.nyc_hourly_profile, subway.HOURLY_PROFILE_SQL),
    "nyc_payment_mix": (jobs.nyc_payment_mix, subway.PAYMENT_MIX_SQL),
    "nyc_weekday_weekend_ratio": (jobs.nyc_weekday_weekend_ratio,
                                  subway.WEEKDAY_WEEKEND_RATIO_SQL),
    "nyc_borough_daily": (jobs.nyc_borough_daily, subway.BOROUGH_DAILY_SQL),
    "nyc_name_variants": (jobs.nyc_name_variants, subway.NAME_VARIANTS_SQL),
    "nyc_late_arrivals": (jobs.nyc_late_arrivals, subway.LATE_ARRIVALS_SQL),
    "subway_hourly_page": (jobs.subway_hourly_page, subway.PAGE_SQL),
    "subway_hourly_quarantine": (jobs.subway_hourly_quarantine, subway.QUARANTINE_SQL),
    "station_locations": (jobs.station_locations, feeds.STATION_LOCATIONS_SQL),
    "mbta_service_days": (jobs.mbta_service_days, feeds.MBTA_SERVICE_DAYS_SQL),
    "mbta_station_ridership": (jobs.mbta_station_ridership, feeds.MBTA_STATION_RIDERSHIP_SQL),
    "mbta_route_ridership": (jobs.mbta_route_ridership, feeds.MBTA_ROUTE_RIDERSHIP_SQL),
    "mbta_time_period_profile": (jobs.mbta_time_period_profile,
                                 feeds.MBTA_TIME_PERIOD_PROFILE_SQL),
    "uta_station_ridership": (jobs.uta_station_ridership, feeds.UTA_STATION_RIDERSHIP_SQL),
    "uta_two_mode_stops": (jobs.uta_two_mode_stops, feeds.UTA_TWO_MODE_STOPS_SQL),
    "uta_stop_monthly_series": (jobs.uta_stop_monthly_series, feeds.UTA_STOP_MONTHLY_SERIES_SQL),
    "uta_mode_monthly": (jobs.uta_mode_monthly, feeds.UTA_MODE_MONTHLY_SQL),
    "cta_station_ridership": (jobs.cta_station_ridership, feeds.CTA_STATION_RIDERSHIP_SQL),
    "cta_daytype_profile": (jobs.cta_daytype_profile, feeds.CTA_DAYTYPE_PROFILE_SQL),
    "cta_monthly_ridership": (jobs.cta_monthly_ridership, feeds.CTA_MONTHLY_RIDERSHIP_SQL),
    "cta_year_over_year": (jobs.cta_year_over_year, feeds.CTA_YEAR_OVER_YEAR_SQL),
    "cta_renamed_stations": (jobs.cta_renamed_stations, feeds.CTA_RENAMED_STATIONS_SQL),
    "metro_features_flat": (jobs.metro_features_flat, feeds.METRO_FEATURES_FLAT_SQL),
    "wmata_station_ridership": (jobs.wmata_station_ridership, feeds.WMATA_STATION_RIDERSHIP_SQL),
    "wmata_month_profile": (jobs.wmata_month_profile, feeds.WMATA_MONTH_PROFILE_SQL),
    "seattle_station_ridership": (jobs.seattle_station_ridership,
                                  feeds.SEATTLE_STATION_RIDERSHIP_SQL),
    "census_response_parse": (jobs.census_response_parse, census.CENSUS_RESPONSE_PARSE_SQL),
    "tract_indicators": (jobs.tract_indicators, census.TRACT_INDICATORS_SQL),
    "census_response_retries": (jobs.census_response_retries,
                                census.CENSUS_RESPONSE_RETRIES_SQL),
    "census_quality_report": (jobs.census_quality_report, census.CENSUS_QUALITY_REPORT_SQL),
    "tract_shape_checks": (jobs.tract_shape_checks, census.TRACT_SHAPE_CHECKS_SQL),
    "quarterly_lines_scan": (jobs.quarterly_lines_scan, quarterly.QUARTERLY_LINES_SCAN_SQL),
    "nyc_stream_daily": (streams.nyc_stream_daily, subway.DAILY_RIDERSHIP_SQL),
    "cta_stream_monthly": (streams.cta_stream_monthly, feeds.CTA_MONTHLY_RIDERSHIP_SQL),
    "station_census_table": (jobs.station_census_table, stations.STATION_CENSUS_TABLE_SQL),
    "stop_tract_lookup": (jobs.stop_tract_lookup, stations.STOP_TRACT_LOOKUP_SQL),
    "agency_ridership_summary": (jobs.agency_ridership_summary,
                                 reports.AGENCY_RIDERSHIP_SUMMARY_SQL),
    "tract_station_counts": (jobs.tract_station_counts, reports.TRACT_STATION_COUNTS_SQL),
    "duplicate_station_rows": (jobs.duplicate_station_rows, reports.DUPLICATE_STATION_ROWS_SQL),
    "busiest_stations_top_k": (jobs.busiest_stations_top_k, reports.BUSIEST_STATIONS_TOP_K_SQL),
    "agency_indicator_means": (jobs.agency_indicator_means, reports.AGENCY_INDICATOR_MEANS_SQL),
    "indicator_correlation": (jobs.indicator_correlation, reports.INDICATOR_CORRELATION_SQL),
    "unmatched_station_names": (jobs.unmatched_station_names,
                                reports.UNMATCHED_STATION_NAMES_SQL),
    "busy_vs_quiet_indicator_gap": (jobs.busy_vs_quiet_indicator_gap,
                                    reports.BUSY_VS_QUIET_INDICATOR_GAP_SQL),
    "agency_median_label": (jobs.agency_median_label, features.AGENCY_MEDIAN_LABEL_SQL),
    "agency_percentile_ranks": (jobs.agency_percentile_ranks,
                                features.AGENCY_PERCENTILE_RANKS_SQL),
    "agency_one_hot": (jobs.agency_one_hot, features.AGENCY_ONE_HOT_SQL),
    "feature_column_medians": (jobs.feature_column_medians, features.FEATURE_COLUMN_MEDIANS_SQL),
    "station_feature_table": (jobs.station_feature_table, features.STATION_FEATURE_TABLE_SQL),
    "fixed_score_metrics": (jobs.fixed_score_metrics, model.FIXED_SCORE_METRICS_SQL),
    "nyc_heavy_hitters_approx": (jobs.nyc_heavy_hitters_approx, subway.HEAVY_HITTERS_SQL),
    "nyc_stream_station_totals": (streams.nyc_stream_station_totals, streams.STATION_TOTALS_SQL),
    "nyc_stream_late_split": (streams.nyc_stream_late_split, streams.LATE_SPLIT_MAIN_SQL),
    "station_tract_assignment": (jobs.station_tract_assignment,
                                 stations.STATION_TRACT_ASSIGNMENT_SQL),
    "feed_coverage_by_month": (jobs.feed_coverage_by_month, reports.FEED_COVERAGE_BY_MONTH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same_rows(job(spark, base), duck(base), sql)
