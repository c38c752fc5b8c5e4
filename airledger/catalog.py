"""Registry of the jobs that need only a data directory, called as `function(spark, data_dir)`."""

from pyspark.sql import SparkSession

from airledger.models import (
    calibration,
    city_days,
    drift,
    gaps,
    imputation,
    profiles,
    trials,
)
from airledger.plans import corrections, estimates, land, quarantine, typed_days
from airledger.reports import (
    air_quality,
    bucket,
    cities,
    ingest,
    sensors,
    stations,
    summaries,
    visitors,
)
from airledger.scratch import temporary_tables

REPORTS = {
    report.__name__: report
    for report in (
        bucket.read_objects_as_text,
        bucket.list_input_objects,
        bucket.scan_two_level_folders,
        bucket.read_mixed_header_files,
        bucket.check_required_columns,
        bucket.infer_column_types,
        ingest.preview_clean_weather,
        ingest.audit_ingest_counts,
        ingest.audit_source_files,
        ingest.find_duplicate_uploads,
        ingest.profile_reading_values,
        ingest.late_arrival_profile,
        ingest.audit_pollution_clocks,
        ingest.audit_weather_downloads,
        quarantine.quarantine_undated_readings,
        land.land_pollution_bucket,
        typed_days.build_typed_day_dataset,
        estimates.upsert_visitor_estimates,
        estimates.build_city_estimate_lookup,
        corrections.upsert_pollution_corrections,
        corrections.reenrich_revised_estimates,
        visitors.enrich_pollution_by_row_date,
        visitors.audit_lookup_date_mismatch,
        visitors.audit_estimate_coverage,
        visitors.audit_estimate_polls,
        visitors.suggest_city_matches,
        visitors.visitor_surges,
        cities.daily_city_pollution_visitors,
        cities.pollution_visitor_correlation,
        cities.top_exposure_cities,
        cities.pollution_rollup,
        cities.pollution_with_latest_weather,
        cities.hourly_city_conditions,
        cities.pollution_by_wind,
        cities.pollution_episodes,
        stations.daily_weather_summary,
        stations.detect_pollution_spikes,
        stations.rolling_24h_pm25,
        stations.station_location_history,
        stations.daily_station_completeness,
        stations.nearby_station_pairs,
        stations.smooth_pm25_exponential,
        stations.station_clusters,
        stations.station_neighbour_agreement,
        stations.clipped_pm25_baseline,
        air_quality.daily_air_quality_index,
        air_quality.map_daily_pm25,
        gaps.fill_station_gaps,
        sensors.sensor_outages,
        sensors.resample_sensor_hourly,
        sensors.stuck_sensor_runs,
        summaries.first_todos_per_user,
        summaries.approx_pm25_percentiles,
        summaries.approx_daily_distinct_counts,
        summaries.approx_busiest_stations,
        summaries.sample_readings_per_city,
        city_days.fit_visitor_effect,
        city_days.forecast_city_pm25,
        calibration.calibrate_sensor_dust,
        imputation.impute_visitor_estimates,
        profiles.cluster_station_profiles,
        drift.detect_sensor_drift,
        trials.trial_sensor_accuracy,
        trials.trial_sensor_precision,
        trials.detect_trial_drift,
        trials.correct_trial_drift,
    )
}


def write_report(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Write a report as Parquet to the new directory `output`, then drop its temporary tables."""
    with temporary_tables():
        REPORTS[name](spark, data_dir).write.parquet(output)
