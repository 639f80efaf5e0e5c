"""Run reports on a lakehouse and publish them as marts for dashboards."""

from pyspark.sql import DataFrame

from meterhouse.cleaning import audits, outliers, repeats, strays
from meterhouse.cleaning.trips import CleaningRules
from meterhouse.ingestion import attempts
from meterhouse.learning import anomalies, rhythms, tariff
from meterhouse.monitoring import completeness, drift
from meterhouse.profiling import trips as profiles
from meterhouse.reports import demand, geography, network, revenue
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.warehouse import data_tests

# Reports grouped by the arguments they take: lakehouse layers and cleaning rules.
_REPORTS_BY_INPUTS = {
    ("log",): (attempts.latest_attempts, attempts.ingest_history),
    ("log", "bronze"): (attempts.reconcile_log_with_bronze,),
    ("bronze",): (
        profiles.preview_trips,
        profiles.profile_nulls,
        profiles.profile_numeric,
        profiles.approx_numeric_profile,
        profiles.value_counts,
        profiles.null_cluster_profile,
        profiles.null_patterns,
        profiles.request_source_profile,
        audits.rule_hit_counts,
        repeats.duplicate_trips,
        repeats.reversal_matching,
    ),
    ("bronze", "rules"): (
        audits.rejection_reason_counts,
        audits.check_assertions,
        strays.out_of_window_trips,
        strays.recoverable_trips,
        repeats.net_revenue_bridge,
    ),
    ("staging",): (
        revenue.kpi_overview,
        revenue.tip_rate,
        demand.daily_trip_metrics,
        demand.daily_trend,
        demand.hourly_demand,
        demand.weekday_demand,
        demand.monthly_demand,
        demand.weekday_hour_heatmap,
        demand.peak_concurrent_trips,
        geography.top_destinations,
        geography.approx_route_durations,
        network.zone_flow_rank,
        network.zone_catchments,
        network.fastest_zone_paths,
        audits.unexpected_null_trips,
        audits.zero_length_trips,
        audits.charge_reconciliation,
        repeats.key_collision_levels,
        repeats.key_collision_report,
        repeats.trip_key_search,
        repeats.near_duplicate_groups,
        outliers.outlier_fences,
        outliers.clipped_fare_bounds,
        outliers.route_duration_outliers,
        data_tests.incomplete_trips,
        data_tests.repeated_trip_ids,
        data_tests.undocumented_payment_types,
        profiles.approx_distinct_counts,
        completeness.vendor_feed_gaps,
        drift.distribution_drift,
        tariff.fit_tariffs,
        rhythms.cluster_zones,
        anomalies.score_trips,
    ),
    ("staging", "rules"): (audits.suspicious_trip_summary,),
    ("staging", "dim_zone"): (
        revenue.revenue_by_zone_payment,
        revenue.revenue_drilldown,
        revenue.revenue_change_split,
        geography.zone_metrics,
        geography.top_zones,
        geography.od_pairs,
        geography.borough_flows,
    ),
}
REPORTS = {
    report.__name__: (report, input_names)
    for input_names, reports in _REPORTS_BY_INPUTS.items()
    for report in reports
}


def publish_report(lake: Lakehouse, name: str) -> DataFrame:
    """Run one of the `REPORTS`, write it to `marts/<name>`, and return the written rows."""
    report, input_names = REPORTS[name]
    rules = CleaningRules.from_settings(lake.settings)
    arguments = [
        rules if input_name == "rules" else getattr(lake, input_name).read()
        for input_name in input_names
    ]
    return lake.publish_mart(name, report(*arguments))
