"""CLI commands that build marts, predictions and exports from the warehouse."""

from argparse import Namespace

from meterhouse.cli.command import CommandRegistry, show
from meterhouse.learning.forecast import forecast_week
from meterhouse.months import month_range
from meterhouse.plans import predictors
from meterhouse.plans.dashboards import refresh_dashboards
from meterhouse.plans.marts import REPORTS, publish_report
from meterhouse.session import scale_shuffle_partitions
from meterhouse.sources.bulk_csv import write_bulk_csv
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.warehouse.catalog import publish_to_catalog
from meterhouse.warehouse.star_schema import register_models

commands = CommandRegistry()


@commands.taking()
def dashboards(lake: Lakehouse, args: Namespace) -> None:
    """Incrementally refresh all dashboard marts, reading trips only for the months that changed."""
    refresh_dashboards(lake)


@commands.taking("reports")
def report(lake: Lakehouse, args: Namespace) -> None:
    """Run reports on all trips, publish them as marts and show their first rows."""
    scale_shuffle_partitions(lake.spark, lake.bronze.path, lake.staging.path)
    for name in args.reports:
        show(args, **{name: publish_report(lake, name)})


@commands.taking()
def list_reports(lake: Lakehouse, args: Namespace) -> None:
    """List the available reports with their descriptions."""
    for name, (report_fn, _) in sorted(REPORTS.items()):
        print(f"{name}: {report_fn.__doc__.splitlines()[0]}")


@commands.taking("statement")
def sql(lake: Lakehouse, args: Namespace) -> None:
    """Run a SQL statement that references warehouse models by name."""
    scale_shuffle_partitions(lake.spark, lake.staging.path)
    register_models(lake)
    show(args, rows=lake.spark.sql(args.statement))


@commands.taking("database")
def catalog(lake: Lakehouse, args: Namespace) -> None:
    """Register the warehouse tables and marts in the Spark catalog, or add their new monthly partitions."""
    print("Published:", ", ".join(publish_to_catalog(lake, args.database)))


@commands.taking("month", "--to")
def export(lake: Lakehouse, args: Namespace) -> None:
    """Export one staged month as CSV for bulk loading into a database."""
    write_bulk_csv(lake.staging.read([args.month]), args.to)


@commands.taking("model", "first", "last")
def learn(lake: Lakehouse, args: Namespace) -> None:
    """Train a model on a range of staged months and save it as a new version."""
    print(
        "Stored version",
        predictors.train_model(lake, args.model, month_range(args.first, args.last)),
    )


@commands.taking("model", "month")
def predict(lake: Lakehouse, args: Namespace) -> None:
    """Score a staged month with the latest version of a model and publish the predictions as a mart."""
    show(args, predictions=predictors.predict(lake, args.model, args.month))


@commands.taking("day")
def forecast(lake: Lakehouse, args: Namespace) -> None:
    """Forecast a week of hourly pickups for every zone and publish the result as a mart."""
    show(
        args,
        forecast=lake.publish_mart(
            "demand_forecast", forecast_week(lake.staging.read(), args.day)
        ),
    )
