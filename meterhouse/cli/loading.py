"""CLI commands that ingest trips and process them through the lakehouse layers."""

from argparse import Namespace

from meterhouse.cli.command import CommandRegistry, show
from meterhouse.ingestion.ingest import ingest_month
from meterhouse.months import month_range
from meterhouse.plans import monthly_run, reissues, stages, upkeep
from meterhouse.plans.backfill import backfill as backfill_range
from meterhouse.plans.renewal import refresh_warehouse
from meterhouse.plans.traced_load import load_with_lineage
from meterhouse.session import scale_shuffle_partitions
from meterhouse.sources.attempt_log import FAILED, read_unnumbered_log
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.landing import list_landing_folder
from meterhouse.sources.progress import Stage
from meterhouse.sources.zone_csv import parse_zones, read_zone_lines
from meterhouse.streaming import STREAMS
from meterhouse.warehouse.staging import seed_zones

commands = CommandRegistry()


@commands.taking("month", "--landing", "--zones", "--test-all-months")
def run(lake: Lakehouse, args: Namespace) -> bool:
    """Run the full pipeline for one month, from landing files to a tested star schema."""
    scale_shuffle_partitions(lake.spark, lake.staging.path, args.landing)
    report = monthly_run.run_month(
        lake, args.landing, args.zones, *args.month, args.test_all_months
    )
    show(args, outcomes=report.outcomes)
    return report.succeeded


@commands.taking("month", "--landing")
def ingest(lake: Lakehouse, args: Namespace) -> bool:
    """Validate one month's landing files and promote them to Bronze."""
    return ingest_month(lake, args.landing, *args.month).status != FAILED


@commands.taking("month")
def clean(lake: Lakehouse, args: Namespace) -> None:
    """Clean one Bronze month, writing valid rows to Silver and rejected rows to quarantine."""
    stages.run_stage(lake, [args.month], Stage.CLEANED)


@commands.taking("month")
def load(lake: Lakehouse, args: Namespace) -> None:
    """Overwrite one month in the staging table with its cleaned trips."""
    stages.run_stage(lake, [args.month], Stage.LOADED)


@commands.taking("--zones")
def seed(lake: Lakehouse, args: Namespace) -> None:
    """Load the zone lookup table."""
    seed_zones(lake, read_zone_lines(lake.spark, args.zones))


@commands.taking()
def build(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild the fact table and all dimensions."""
    stages.rebuild(lake)


@commands.taking()
def resume(lake: Lakehouse, args: Namespace) -> None:
    """Run the remaining stages for every Bronze month that is not yet in the fact table."""
    stages.resume(lake)


@commands.taking("first", "last")
def backfill(lake: Lakehouse, args: Namespace) -> None:
    """Clean and load a range of Bronze months in one run."""
    show(args, counts=backfill_range(lake, args.first, args.last))


@commands.taking("first", "last", "--landing")
def load_traced(lake: Lakehouse, args: Namespace) -> bool:
    """Load the valid files for a range of months into the fact table, with file and row lineage for every trip."""
    landing_files = list_landing_folder(
        lake.spark, args.landing, month_range(args.first, args.last)
    )
    rejected_files = load_with_lineage(lake, landing_files)
    show(args, turned_away=rejected_files)
    return rejected_files.isEmpty()


@commands.taking("--issues", "--force")
def republish(lake: Lakehouse, args: Namespace) -> bool:
    """Overwrite months in every layer with their latest complete issue, rejecting truncated or mislabelled issues."""
    issues = reissues.read_issues(lake.spark, args.issues)
    if args.force:
        replaced_months = reissues.republish(lake, issues)
        all_accepted = True
    else:
        replaced_months, rejected_issues = reissues.validate_and_apply_issues(
            lake, issues
        )
        show(args, refused=rejected_issues)
        all_accepted = rejected_issues.isEmpty()
    print("Replaced:", ", ".join(map(str, replaced_months)) or "nothing")
    return all_accepted


@commands.taking("--zones")
def renew(lake: Lakehouse, args: Namespace) -> None:
    """Refresh staging, the calendar, the fact table, the daily mart and the zones in order, each atomically."""
    refresh_warehouse(lake, parse_zones(read_zone_lines(lake.spark, args.zones)))


@commands.taking()
def reprocess(lake: Lakehouse, args: Namespace) -> bool:
    """Rerun clean and load for every month logged as ingested. Missing input fails only the affected month."""
    outcomes = upkeep.reprocess_ingested_months(lake)
    show(args, outcomes=outcomes)
    return outcomes.where(f"'{FAILED}' IN (clean_status, load_status)").isEmpty()


@commands.taking("--file-bytes")
def compact(lake: Lakehouse, args: Namespace) -> None:
    """Compact every monthly Silver partition that has too many small files."""
    show(args, months=upkeep.compact_silver(lake, args.file_bytes))


@commands.taking("--json")
def import_log(lake: Lakehouse, args: Namespace) -> None:
    """Initialize the attempt log from a JSON array of earlier attempts."""
    lake.log.start_from(read_unnumbered_log(lake.spark, args.json))


@commands.taking("job", "--inbox", "--every", "--max-files")
def stream(lake: Lakehouse, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in an inbox directory."""
    STREAMS[args.job](lake).start(
        args.inbox, args.every, args.max_files
    ).awaitTermination()
