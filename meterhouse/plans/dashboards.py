"""Incrementally refresh the dashboard marts without rereading trips from unchanged months.

Each month is aggregated once, by hour and by route. These aggregates scale with the number of hours and routes
rather than with trip volume, and every dashboard is computed from them.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from meterhouse.concurrency import run_together
from meterhouse.months import Month
from meterhouse.reports import demand, geography, network, revenue
from meterhouse.reports.measures import summarise
from meterhouse.schemas import BATCH_SCHEMA, TOTALS_SCHEMA
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.progress import Stage
from meterhouse.sources.tables import MonthlyTable
from meterhouse.warehouse.staging import staged_trips

log = logging.getLogger(__name__)


def build_dashboard_reports(
    hourly_totals: DataFrame, route_totals: DataFrame, zones: DataFrame
) -> dict[str, DataFrame]:
    """Build every dashboard report from the two aggregate tables, keyed by mart name."""
    return {
        "kpi_overview": revenue.kpi_overview(hourly_totals),
        "daily_trip_metrics": demand.daily_trip_metrics(hourly_totals),
        "daily_trend": demand.daily_trend(hourly_totals),
        "hourly_demand": demand.hourly_demand(hourly_totals),
        "weekday_demand": demand.weekday_demand(hourly_totals),
        "monthly_demand": demand.monthly_demand(hourly_totals),
        "weekday_hour_heatmap": demand.weekday_hour_heatmap(hourly_totals),
        "zone_metrics": geography.zone_metrics(route_totals, zones),
        "top_zones": geography.top_zones(route_totals, zones),
        "od_pairs": geography.od_pairs(route_totals, zones),
        "top_destinations": geography.top_destinations(route_totals),
        "borough_flows": geography.borough_flows(route_totals, zones),
        "zone_flow_rank": network.zone_flow_rank(route_totals),
        "zone_catchments": network.zone_catchments(route_totals),
        "revenue_by_zone_payment": revenue.revenue_by_zone_payment(route_totals, zones),
        "revenue_drilldown": revenue.revenue_drilldown(route_totals, zones),
        "tip_rate": revenue.tip_rate(route_totals),
    }


def replace_totals(
    lake: Lakehouse, trips: DataFrame, months: Collection[Month]
) -> None:
    """Overwrite the given months in both aggregate tables with totals computed from valid `trips`."""

    def overwrite_partitions(table: MonthlyTable) -> None:
        grain = [name for name in table.columns if name not in TOTALS_SCHEMA]
        table.replace(
            summarise(trips, grain, *TOTALS_SCHEMA).hint("rebalance", *BATCH_SCHEMA),
            months,
        )

    run_together(
        lake.spark,
        partial(overwrite_partitions, lake.hourly_totals),
        partial(overwrite_partitions, lake.route_totals),
    )


def aggregate_changed_months(lake: Lakehouse) -> list[Month]:
    """Recompute the totals of months loaded into the fact table since they were last aggregated."""
    changed_months = [
        month
        for month, stage in lake.progress.stages().items()
        if stage == Stage.MODELLED
    ]
    if changed_months:
        trips = staged_trips(lake, changed_months)
        with lake.progress.advancing(changed_months, Stage.SUMMARISED):
            replace_totals(lake, trips, changed_months)
    return changed_months


def refresh_dashboards(lake: Lakehouse) -> list[Month]:
    """Aggregate the months loaded into the fact table since the last refresh, and republish every dashboard.

    A partially processed month keeps its previous totals. Returns the months that were aggregated.
    """
    changed_months = aggregate_changed_months(lake)
    reports = build_dashboard_reports(
        lake.hourly_totals.read(), lake.route_totals.read(), lake.dim_zone.read()
    )
    run_together(
        lake.spark,
        *(partial(lake.publish_mart, name, df) for name, df in reports.items())
    )
    log.info(
        "Published %d dashboards after summing up %d changed months",
        len(reports),
        len(changed_months),
    )
    return changed_months
