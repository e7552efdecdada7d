"""One entry point per job: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the raw input tables as Parquet files
(``<base_dir>/<table>.parquet``). Every job reads whole tables and returns a
lazy DataFrame; jobs that must write something (the station table, side
tables) write below the shared checkpoint folder and return what a caller
reads next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.operators.lineage import freeze
from stationlens.operators.ranking import exact_column_medians
from stationlens.plans import (access, census, effects, features, feeds, gaps, model, quarterly,
                               reports, siting, stations, subway)
from stationlens.session import published_folder, scratch_path
from stationlens.sources.csv_files import replace_rows, write_table
from stationlens.sources.tables import files_state, read_table


STATION_INPUTS = ["subway_hourly", "ons_pages", "monthly_pages", "metro_pages", "station_daily",
                  "link_ridership", "gtfs_stops", "tract_shapes", "acs_responses"]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# Artifacts built once per session and input folder: the materialised station
# table, its published CSV copy and the trained model. Reports over the
# station table read the materialised copy instead of rebuilding six feeds,
# the spatial join and the census parse every time. They are built anew once
# any input file has changed.
_ARTIFACTS: dict[tuple[str, str, str], tuple[int, object]] = {}


def _artifact(spark: SparkSession, base_dir: str, what: str, build):
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), what)
    state = files_state(spark, base_dir, STATION_INPUTS)
    if key not in _ARTIFACTS or _ARTIFACTS[key][0] != state:
        _ARTIFACTS[key] = state, build()
    return _ARTIFACTS[key][1]


def _station_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station table with tract keys, materialised once (checkpoint)."""
    return _artifact(spark, base_dir, "station-rows", lambda: freeze(
        stations.station_census_table(spark, base_dir, keep_keys=True)))


def _station_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _station_rows(spark, base_dir).select(*stations.STATION_TABLE_COLUMNS)


# ------------------------------------------------------------ hourly export

def nyc_station_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.station_week_ridership(_t(spark, base_dir, "subway_hourly"))


def nyc_busier_than_median(spark: SparkSession, base_dir: str) -> DataFrame:
    # The station averages are read twice (median, then the label join), so
    # they are materialised once rather than recomputed from the export.
    rows = freeze(nyc_station_ridership(spark, base_dir))
    labelled = features.median_label(rows)
    return labelled.select("station", "avg_boardings_per_day", "agency", "above_median")


def nyc_daily_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.daily_ridership(_t(spark, base_dir, "subway_hourly"))


def nyc_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.hourly_profile(_t(spark, base_dir, "subway_hourly"))


def nyc_payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.payment_mix(_t(spark, base_dir, "subway_hourly"))


def nyc_weekday_weekend_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.weekday_weekend_ratio(nyc_daily_ridership(spark, base_dir))


def nyc_borough_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.borough_daily(_t(spark, base_dir, "subway_hourly"))


def nyc_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.name_variants(_t(spark, base_dir, "subway_hourly"))


def nyc_distinct_units_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.distinct_units_estimate(_t(spark, base_dir, "subway_hourly"))


def nyc_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.heavy_hitters(_t(spark, base_dir, "subway_hourly"))


def nyc_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.late_arrivals(_t(spark, base_dir, "subway_hourly"))


def subway_hourly_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return subway.page(_t(spark, base_dir, "subway_hourly"))


def subway_hourly_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed checks; they and the valid records are published as two tables."""
    valid, failures = subway.quarantine(_t(spark, base_dir, "subway_hourly"))
    write_table(valid, published_folder(spark, "subway-hourly-valid"))
    return write_table(failures, published_folder(spark, "subway-hourly-quarantine"))


# ------------------------------------------------------------ MBTA layer

def mbta_station_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.mbta_station_ridership(_t(spark, base_dir, "ons_pages"),
                                        _t(spark, base_dir, "gtfs_stops"))


def mbta_service_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.mbta_service_days(_t(spark, base_dir, "ons_pages"))


def mbta_route_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.mbta_route_ridership(_t(spark, base_dir, "ons_pages"))


def mbta_time_period_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.mbta_time_period_profile(_t(spark, base_dir, "ons_pages"))


# ------------------------------------------------------------ UTA layer

def uta_station_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.uta_station_ridership(_t(spark, base_dir, "monthly_pages"),
                                       _t(spark, base_dir, "gtfs_stops"))


def uta_two_mode_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.uta_two_mode_stops(_t(spark, base_dir, "monthly_pages"))


def uta_stop_monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.uta_stop_monthly_series(_t(spark, base_dir, "monthly_pages"))


def uta_mode_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.uta_mode_monthly(_t(spark, base_dir, "monthly_pages"))


# ------------------------------------------------------------ CTA daily feed

def cta_station_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.cta_station_ridership(_t(spark, base_dir, "station_daily"),
                                       _t(spark, base_dir, "gtfs_stops"))


def cta_daytype_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.cta_daytype_profile(_t(spark, base_dir, "station_daily"))


def cta_monthly_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.cta_monthly_ridership(_t(spark, base_dir, "station_daily"))


def cta_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.cta_year_over_year(_t(spark, base_dir, "station_daily"))


def cta_renamed_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.cta_renamed_stations(_t(spark, base_dir, "station_daily"))


# ------------------------------------------------------------ WMATA and Seattle

def wmata_station_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.wmata_station_ridership(_t(spark, base_dir, "metro_pages"))


def wmata_month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.wmata_month_profile(_t(spark, base_dir, "metro_pages"))


def metro_features_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.metro_features(_t(spark, base_dir, "metro_pages"))


def seattle_station_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.seattle_station_ridership(_t(spark, base_dir, "link_ridership"))


# ------------------------------------------------------------ stops, tracts, census

def station_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.station_locations(_t(spark, base_dir, "gtfs_stops"))


def stop_tract_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.stop_tract_lookup(_t(spark, base_dir, "gtfs_stops"),
                                    _t(spark, base_dir, "tract_shapes"))


def tract_shape_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.tract_shape_checks(_t(spark, base_dir, "tract_shapes"))


def census_response_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_response_parse(_t(spark, base_dir, "acs_responses"))


def census_response_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_response_retries(_t(spark, base_dir, "acs_responses"))


def census_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.census_quality_report(_t(spark, base_dir, "acs_responses"))


def tract_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators of every tract, published as a table."""
    return write_table(census.tract_indicators(_t(spark, base_dir, "acs_responses")),
                       published_folder(spark, "tract-indicators"))


def indicator_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return census.indicator_quantiles_approx(
        census.tract_indicators(_t(spark, base_dir, "acs_responses")))


# ------------------------------------------------------------ quarterly export

def quarterly_lines_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarterly.quarterly_lines_scan(_t(spark, base_dir, "quarterly_lines"))


def quarterly_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records; they and the malformed lines are published as two tables."""
    records, malformed = quarterly.quarterly_lines_parse(_t(spark, base_dir, "quarterly_lines"))
    write_table(malformed, published_folder(spark, "quarterly-malformed"))
    return write_table(records, published_folder(spark, "quarterly-records"))


# ------------------------------------------------------------ station table

def station_census_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station table; each run publishes it as a headered CSV that replaces the last one."""
    table = freeze(stations.station_census_table(spark, base_dir))
    stations.write_station_table(table, published_folder(spark, "station-census"))
    return table


def published_station_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the station table, write it as CSV, and read the published copy back."""
    def build() -> DataFrame:
        out_dir = scratch_path(spark, "station-table")
        stations.write_station_table(_station_table(spark, base_dir), out_dir)
        return stations.read_station_table(spark, out_dir)
    return _artifact(spark, base_dir, "published-station-table", build)


def agency_ridership_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.agency_ridership_summary(_station_table(spark, base_dir))


def tract_station_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tract_station_counts(_station_rows(spark, base_dir))


def _feed_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """(feed, station) of the three feeds that take their locations from a stop list."""
    mbta = feeds.layer_attributes(_t(spark, base_dir, "ons_pages"), "stop_name").select(
        F.lit("mbta").alias("feed"), F.col("stop_name").alias("station"))
    uta = feeds.layer_attributes(_t(spark, base_dir, "monthly_pages"), "stopname").select(
        F.lit("uta").alias("feed"), F.col("stopname").alias("station"))
    cta = _t(spark, base_dir, "station_daily").select(
        F.lit("cta").alias("feed"), F.col("stationname").alias("station"))
    return mbta.unionByName(uta).unionByName(cta)


def unmatched_station_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unmatched_station_names(_feed_names(spark, base_dir), _t(spark, base_dir, "gtfs_stops"))


def duplicate_station_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_station_rows(_station_table(spark, base_dir))


def indicator_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.indicator_correlation(_station_table(spark, base_dir))


def busiest_stations_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.busiest_stations_top_k(_station_table(spark, base_dir))


def agency_indicator_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.agency_indicator_means(_station_table(spark, base_dir))


def busy_vs_quiet_indicator_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.busy_vs_quiet_indicator_gap(_station_table(spark, base_dir))


def agency_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.agency_median_approx(_station_table(spark, base_dir))


# ------------------------------------------------------------ features and model

def agency_median_label(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = features.median_label(features.with_row_ids(_station_table(spark, base_dir)))
    return labelled.select("station", "agency", "avg_boardings_per_day", "agency_median",
                           "above_median")


def agency_percentile_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = features.null_sentinels(features.with_row_ids(_station_table(spark, base_dir)))
    return features.ranked(rows).select("station", "agency", *features.RANKED)


def agency_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _station_table(spark, base_dir).select("station", "agency")
    return features.one_hot(rows)


def feature_column_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    unfilled = features.unfilled_features(_station_table(spark, base_dir))
    return exact_column_medians(unfilled, features.FEATURES)


def station_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _artifact(spark, base_dir, "feature-table", lambda: freeze(
        features.feature_table(published_station_table(spark, base_dir))))


def agency_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    split = model.split_features(station_feature_table(spark, base_dir))
    return split.select("station", "agency", "split")


def fixed_score_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.fixed_score_metrics(station_feature_table(spark, base_dir))


def _evaluation(spark: SparkSession, base_dir: str) -> model.Evaluation:
    return _artifact(spark, base_dir, "evaluation", lambda: model.train_and_evaluate(
        station_feature_table(spark, base_dir)))


def ridership_classifier_train_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    return _evaluation(spark, base_dir).split_metrics


def station_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _evaluation(spark, base_dir).scored
    return scored.select("station", "agency", "split", "label", "probability", "prediction")


def test_accuracy_by_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    return _evaluation(spark, base_dir).test_accuracy


def early_stopping_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return _evaluation(spark, base_dir).training.history


def station_tract_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station row with the tract it was placed in (NULL keys when none)."""
    return _station_rows(spark, base_dir).select(
        "station", "agency", "avg_boardings_per_day", "latitude", "longitude",
        "state", "county", "tract")


def feed_coverage_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations reporting and mean daily boardings per agency and month, across feeds."""
    return reports.feed_coverage_by_month(
        nyc_daily_ridership(spark, base_dir),
        feeds.daily_rows(_t(spark, base_dir, "station_daily")),
        feeds.layer_attributes(_t(spark, base_dir, "monthly_pages"), "stopname", "year_", "month_",
                               "avgboardings"),
        feeds.metro_features(_t(spark, base_dir, "metro_pages")))


def quarterly_stop_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weekday ons and offs per stop of the quarterly export."""
    return quarterly.quarterly_stop_ridership(quarterly_lines_parse(spark, base_dir))


def quarterly_station_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station rows of the quarterly export, ready for the station table."""
    records, _ = quarterly.quarterly_lines_parse(_t(spark, base_dir, "quarterly_lines"))
    return quarterly.quarterly_station_rows(records, _t(spark, base_dir, "quarterly_stops"))


# ------------------------------------------------------------ access to rail

def tract_nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tract's population, nearest station and the distance to it."""
    return access.tract_nearest_station(_station_table(spark, base_dir), _t(spark, base_dir, "tract_shapes"),
                                        census.tract_indicators(_t(spark, base_dir, "acs_responses")))


def station_catchment_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and demographics within a mile of every station row."""
    return access.station_catchment_census(_station_table(spark, base_dir), _t(spark, base_dir, "tract_shapes"),
                                           census.tract_indicators(_t(spark, base_dir, "acs_responses")))


def nyc_fare_class_by_poverty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subway ridership by fare class and poverty level of the station's tract."""
    return access.fare_class_by_poverty(_t(spark, base_dir, "subway_hourly"), _t(spark, base_dir, "tract_shapes"),
                                        census.tract_indicators(_t(spark, base_dir, "acs_responses")))


def station_table_agency_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """A copy of the station table in which the quarterly export's agency is replaced by its present rows."""
    target = scratch_path(spark, "refreshed-stations")
    write_table(_station_table(spark, base_dir), target)
    rows = stations.with_census(quarterly_station_rows(spark, base_dir), _t(spark, base_dir, "tract_shapes"),
                                census.tract_indicators(_t(spark, base_dir, "acs_responses")))
    return replace_rows(rows, target, "agency", quarterly.QUARTERLY_AGENCY)


# ------------------------------------------------------------ explaining ridership

def demographic_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect of each feature on being busier than the agency's median, all others held equal."""
    return effects.demographic_effects(station_feature_table(spark, base_dir))


def ridership_vs_expected(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each station's ridership rank is from what its neighbourhood suggests."""
    return effects.ridership_vs_expected(station_feature_table(spark, base_dir))


def new_station_potential(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracts without a station, by the chance that one there would be busier than its agency's median."""
    return siting.new_station_potential(
        _station_rows(spark, base_dir), _t(spark, base_dir, "tract_shapes"),
        census.tract_indicators(_t(spark, base_dir, "acs_responses")), tract_nearest_station(spark, base_dir),
        station_feature_table(spark, base_dir), feature_column_medians(spark, base_dir))


def leave_one_agency_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions for each agency by a model trained on all others."""
    return _artifact(spark, base_dir, "leave-one-out", lambda: freeze(
        model.leave_one_agency_out(station_feature_table(spark, base_dir))))


# ------------------------------------------------------------ gaps in the data

def station_name_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed station with the stop-list station it means, despite other spelling."""
    return gaps.station_name_matching(freeze(_feed_names(spark, base_dir).distinct()),
                                      _t(spark, base_dir, "gtfs_stops"))


def feature_gap_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why station rows lack model features, per agency and feature."""
    return gaps.feature_gap_causes(_station_rows(spark, base_dir),
                                   census.census_response_parse(_t(spark, base_dir, "acs_responses")))


def tract_gap_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing tract indicators, estimated from the tracts around."""
    return gaps.tract_gap_estimates(_t(spark, base_dir, "tract_shapes"),
                                    census.tract_indicators(_t(spark, base_dir, "acs_responses")))
