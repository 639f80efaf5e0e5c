"""Commands for validating source files before loading and auditing the layers afterwards."""

from argparse import Namespace

from pyspark.sql.functions import col, desc

from meterhouse.cleaning.audits import compute_rule_change_impact
from meterhouse.cleaning.trips import CleaningRules
from meterhouse.cli.command import CommandRegistry, show
from meterhouse.ingestion import attempts, files, gate
from meterhouse.monitoring.completeness import compute_month_coverage
from meterhouse.monitoring.layers import audit_layers
from meterhouse.months import in_months, month_range
from meterhouse.plans import reissues
from meterhouse.plans.monthly_run import check_warehouse
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.session import scale_shuffle_partitions
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.landing import decode_trips, list_landing_folder, read_footers
from meterhouse.sources.scratch import materialize
from meterhouse.sources.settings import read_settings
from meterhouse.sources.zone_csv import parse_zones, read_zone_lines
from meterhouse.warehouse.lineage import origins_of
from meterhouse.warehouse.zone_editions import zone_list_changes

commands = CommandRegistry()


@commands.taking("months")
def test(lake: Lakehouse, args: Namespace) -> bool:
    """Run the warehouse's data tests."""
    scale_shuffle_partitions(lake.spark, lake.staging.path)
    test_report = check_warehouse(lake, args.months or None)
    show(args, tests=test_report.results)
    return test_report.passed


@commands.taking("first", "last")
def audit(lake: Lakehouse, args: Namespace) -> bool:
    """Reconcile trips and values between each pipeline step's input and output for a range of months."""
    months = month_range(args.first, args.last)
    audit_results = lake.publish_mart("audit_layers", audit_layers(lake, months))
    drifted_files = lake.bronze.drifted_files(months)
    lost_values = materialize(
        drifted_files.select("file_id", "file_name").join(
            files.lost_values(decode_trips(drifted_files)), "file_id"
        )
    )
    show(
        args,
        steps=audit_results.orderBy("is_intact", *BATCH_SCHEMA, "step"),
        lost_values=lost_values,
    )
    return audit_results.where("NOT is_intact").isEmpty() and lost_values.isEmpty()


@commands.taking("first", "last", "--landing")
def inspect_files(lake: Lakehouse, args: Namespace) -> bool:
    """Show landing files that would fail validation, have schema drift, lose values or contain the wrong month."""
    landing_files = list_landing_folder(
        lake.spark, args.landing, month_range(args.first, args.last)
    )
    footers = materialize(read_footers(landing_files))
    rejected_files = gate.judge_files(footers).where(col("verdict") != gate.OK)
    mislabelled_files = materialize(
        files.detect_file_month_mismatch(landing_files).where("is_mislabelled")
    )
    lost_values = materialize(files.lost_values(decode_trips(landing_files)))
    file_names = footers.select("file_id", "file_name")
    show(
        args,
        rejected=rejected_files.select(*BATCH_SCHEMA, "file_name", "verdict", "reason"),
        drift=files.build_schema_drift_report(footers),
        lost_values=file_names.join(lost_values, "file_id").drop("file_id"),
        mislabelled=file_names.join(mislabelled_files, "file_id").drop("file_id"),
    )
    return (
        rejected_files.isEmpty()
        and lost_values.isEmpty()
        and mislabelled_files.isEmpty()
    )


@commands.taking("--issues")
def inspect_issues(lake: Lakehouse, args: Namespace) -> None:
    """Compare reissued months with Bronze and show the days missing from each version."""
    scale_shuffle_partitions(lake.spark, args.issues)
    reissued_trips = reissues.read_issues(lake.spark, args.issues)
    raw = lake.bronze.read(reissues.get_latest_issues(reissued_trips))
    show(
        args,
        months=reissues.detect_changed_months(raw, reissued_trips).orderBy(
            *BATCH_SCHEMA
        ),
        corrections=reissues.reissue_corrections(raw, reissued_trips).orderBy(
            *BATCH_SCHEMA, desc("rides")
        ),
        coverage=compute_month_coverage(reissued_trips).orderBy(
            *BATCH_SCHEMA, "issue_no"
        ),
    )


@commands.taking("--zones")
def inspect_zones(lake: Lakehouse, args: Namespace) -> None:
    """Show what loading a new zone list would change and how many trips would be affected."""
    new_zones = parse_zones(read_zone_lines(lake.spark, args.zones))
    show(
        args,
        changes=zone_list_changes(
            lake.staging.read(), lake.zone_seed.read(), new_zones
        ).orderBy(desc("trips")),
    )


@commands.taking("first", "last", "--settings")
def inspect_rules(lake: Lakehouse, args: Namespace) -> None:
    """Show how the proposed cleaning rules would reclassify trips in a range of months."""
    current_rules = CleaningRules.from_settings(lake.settings)
    proposed_rules = CleaningRules.from_settings(
        read_settings(lake.spark, args.settings)
    )
    raw = lake.bronze.read(month_range(args.first, args.last))
    show(
        args,
        impact=compute_rule_change_impact(raw, current_rules, proposed_rules).orderBy(
            *BATCH_SCHEMA, desc("trips")
        ),
    )


@commands.taking("trip_ids")
def trace(lake: Lakehouse, args: Namespace) -> None:
    """Show the source files and rows for the given trips. Only covers months loaded with `load-traced`."""
    show(args, origins=origins_of(lake, args.trip_ids))


@commands.taking()
def status(lake: Lakehouse, args: Namespace) -> None:
    """List the last completed stage for each month."""
    for month in lake.months():
        print(month, lake.progress.reached(month).name.lower())


@commands.taking("first", "last")
def pending(lake: Lakehouse, args: Namespace) -> None:
    """List the months in a range that are pending ingestion."""
    show(
        args,
        months=attempts.pending_months(lake.log.read(), args.first, args.last).orderBy(
            "expected_file"
        ),
    )


@commands.taking("month")
def history(lake: Lakehouse, args: Namespace) -> None:
    """List the ingestion attempts for one month."""
    show(
        args,
        attempts=attempts.ingest_history(
            lake.log.read().where(in_months([args.month]))
        ).orderBy("attempt_no"),
    )
