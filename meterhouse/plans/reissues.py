"""Process reissued months. An issue is a full snapshot of a month that supersedes all earlier issues."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64, zeroifnull

from meterhouse.cleaning.trips import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    filter_valid_trips,
)
from meterhouse.functions.columns import varying_columns
from meterhouse.monitoring.completeness import find_incomplete_issues
from meterhouse.monitoring.layers import count_rows_by_layer
from meterhouse.months import Month, count_by_month, in_months, collect_months
from meterhouse.operators.joins import full_outer_join_all
from meterhouse.operators.row_diff import diff_rows, content_digest
from meterhouse.plans.stages import resume
from meterhouse.schemas import (
    BATCH_SCHEMA,
    REJECTED_ISSUES_SCHEMA,
    REISSUED_TRIPS_SCHEMA,
    RIDE_KEY,
    TRIP_SCHEMA,
    to_ddl,
)
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.progress import Stage
from meterhouse.sources.tables import MonthlyTable, literal_table

Issues = dict[Month, int]


class ReissueResult(NamedTuple):
    """The months overwritten by incoming issues (`replaced`) and the rejected issues with their missing days (`refused`)."""

    replaced: list[Month]
    refused: DataFrame


def read_issues(spark: SparkSession, path: str) -> DataFrame:
    """Read reissued trips with their batch and `issue_no`, ignoring columns that are not in the warehouse schema."""
    return spark.read.schema(to_ddl(REISSUED_TRIPS_SCHEMA)).parquet(path)


def get_latest_issues(reissued: DataFrame) -> Issues:
    """Return the highest issue number for each month."""
    latest_rows = reissued.groupBy(*BATCH_SCHEMA).max("issue_no").collect()
    return {Month(year, month): issue_no for year, month, issue_no in latest_rows}


def build_issue_table(spark: SparkSession, issues: Issues) -> DataFrame:
    return literal_table(
        spark,
        [(*month, issue_no) for month, issue_no in issues.items()],
        BATCH_SCHEMA | {"issue_no": "int"},
    )


def filter_by_issues(reissued: DataFrame, issues: Issues) -> DataFrame:
    """Return the rows of the given issues. Uses a filter rather than a join so the scan can prune all other issues."""
    return reissued.where(
        reduce(
            or_,
            (_matches_issue(issues, issue_no) for issue_no in set(issues.values())),
            lit(False),
        )
    )


def _matches_issue(issues: Issues, issue_no: int) -> Column:
    return (col("issue_no") == issue_no) & in_months(
        month for month in issues if issues[month] == issue_no
    )


def detect_changed_months(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Classify each month as `new`, `changed`, `unchanged` or `not_reissued`, based on its latest issue.

    The two sides are compared by digest to avoid shuffling trips. For months without an issue,
    only the row count is computed.
    """
    issues = get_latest_issues(reissued)
    digest = content_digest(TRIP_SCHEMA)
    latest_trips = filter_by_issues(reissued, issues)
    comparison = full_outer_join_all(
        BATCH_SCHEMA,
        count_by_month(raw, "old_rows"),
        raw.where(in_months(issues))
        .groupBy(*BATCH_SCHEMA)
        .agg(digest.alias("old_digest")),
        latest_trips.groupBy(*BATCH_SCHEMA).agg(
            count("*").alias("new_rows"), digest.alias("new_digest")
        ),
    )
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    change_kind = (
        when(new_rows == 0, "not_reissued")
        .when(old_rows == 0, "new")
        .when(
            (old_rows == new_rows) & (col("old_digest") == col("new_digest")),
            "unchanged",
        )
        .otherwise("changed")
    )
    return comparison.fillna(0).select(
        *BATCH_SCHEMA, old_rows, new_rows, change_kind.alias("change_kind")
    )


def reissue_row_changes(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the records whose occurrence count differs between Bronze and the latest issue, for months in both."""
    raw_months = set(collect_months(raw))
    issues = {
        month: issue_no
        for month, issue_no in get_latest_issues(reissued).items()
        if month in raw_months
    }
    return diff_rows(
        raw.where(in_months(issues)),
        filter_by_issues(reissued, issues),
        [*BATCH_SCHEMA, *TRIP_SCHEMA],
    )


def reissue_corrections(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count the rides `added`, `removed` or `corrected` by each month's latest issue, with the change in totals.

    A ride is keyed by vendor and pickup and dropoff times and zones. It is corrected if it has both removed and
    added records, in which case `corrected_fields` lists the columns that differ.
    """
    row_delta = col("new_copies") - col("old_copies")
    non_key_columns = [name for name in TRIP_SCHEMA if name not in RIDE_KEY]
    change_kind = (
        when(F.min(row_delta) > 0, "added")
        .when(F.max(row_delta) < 0, "removed")
        .otherwise("corrected")
    )
    # Hash string columns, since min/max on strings would force a sort-based aggregation.
    string_hashes = {
        name: xxhash64(name)
        for name in non_key_columns
        if TRIP_SCHEMA[name] == "string"
    }
    return (
        reissue_row_changes(raw, reissued)
        .withColumns(string_hashes)
        .groupBy(*BATCH_SCHEMA, *RIDE_KEY)
        .agg(
            change_kind.alias("change_kind"),
            when(change_kind == "corrected", varying_columns(non_key_columns)).alias(
                "corrected_fields"
            ),
            F.sum(row_delta).alias("row_change"),
            F.sum(row_delta * zeroifnull("total_amount")).alias("amount_change"),
        )
        .groupBy(*BATCH_SCHEMA, "change_kind", "corrected_fields")
        .agg(
            count("*").alias("rides"),
            *(F.sum(name).alias(name) for name in ("row_change", "amount_change"))
        )
    )


def stage_latest_issues(
    staging: MonthlyTable,
    reissued: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> Issues:
    """Overwrite each reissued month in `staging` with the valid rows of its latest issue, even if there are none."""
    issues = get_latest_issues(reissued)
    staging.replace(
        filter_valid_trips(filter_by_issues(reissued, issues), rules), issues
    )
    return issues


def validate_and_apply_issues(lake: Lakehouse, reissued: DataFrame) -> ReissueResult:
    """Validate every issue, and load each month's latest complete issue from Bronze through to the fact table.

    An issue with missing days is rejected and recorded once in `refused_issues`. The operation is idempotent,
    and the result does not depend on the order in which issues arrive.
    """
    issue_key = [*BATCH_SCHEMA, "issue_no"]
    rejected = literal_table(
        lake.spark, find_incomplete_issues(reissued).collect(), REJECTED_ISSUES_SCHEMA
    )
    newly_rejected = rejected.join(lake.refused_issues.read(), issue_key, "left_anti")
    if not newly_rejected.isEmpty():
        lake.refused_issues.append(newly_rejected.coalesce(1))

    accepted = get_latest_issues(
        reissued.select(*issue_key).distinct().join(rejected, issue_key, "left_anti")
    )
    replaced_months = store_issues(lake, reissued, accepted)
    resume(lake, sorted(accepted))
    return ReissueResult(replaced_months, rejected)


def store_issues(lake: Lakehouse, reissued: DataFrame, issues: Issues) -> list[Month]:
    """Write the given issues to Bronze, mark the downstream layers as stale, and return the replaced months.

    An issue is skipped if it is older than the active issue, or is the active issue and was already written in full.
    """
    entries = lake.applied_issues.read()
    active = get_latest_issues(entries)
    fully_written = get_latest_issues(entries.where("portion_id IS NULL"))
    pending = {
        month: issue_no
        for month, issue_no in issues.items() - fully_written.items()
        if issue_no >= active.get(month, issue_no)
    }
    if pending:
        lake.progress.step_back(pending, Stage.RAW)
        lake.bronze.store(filter_by_issues(reissued, pending))
        record_issues(lake, pending)
    return sorted(pending)


def summarise_active_issues(lake: Lakehouse) -> DataFrame:
    """Return each month's active issue, rejected issue count, row count per layer and stored revenue."""
    metrics = full_outer_join_all(
        BATCH_SCHEMA,
        build_issue_table(lake.spark, get_latest_issues(lake.applied_issues.read())),
        count_by_month(lake.refused_issues.read(), "refused_issues"),
        count_by_month(lake.bronze.read(), "bronze_rows"),
        count_rows_by_layer(lake),
    )
    count_columns = [
        "refused_issues",
        "bronze_rows",
        "quarantine_rows",
        "silver_rows",
        "staging_rows",
        "fact_rows",
    ]
    return metrics.fillna(0, count_columns).select(
        *BATCH_SCHEMA, "issue_no", *count_columns, "revenue"
    )


def republish(lake: Lakehouse, reissued: DataFrame) -> list[Month]:
    """Process new or changed months through every layer, and return those months.

    Unlike `validate_and_apply_issues`, this skips the completeness check, so it can load a month with a no-service day.
    An issue is skipped if this job or the streaming job has already applied a newer one to its month.
    """
    applied = get_latest_issues(lake.applied_issues.read())
    incoming = get_latest_issues(reissued)
    issues = {
        month: issue_no
        for month, issue_no in incoming.items()
        if issue_no >= applied.get(month, issue_no)
    }
    comparison = detect_changed_months(
        lake.bronze.read(issues), filter_by_issues(reissued, issues)
    )
    changed_months = collect_months(
        comparison.where("change_kind IN ('new', 'changed')")
    )
    lake.progress.step_back(changed_months, Stage.RAW)
    lake.bronze.store(
        filter_by_issues(reissued, {month: issues[month] for month in changed_months})
    )
    record_issues(lake, issues)
    resume(lake, sorted(issues))
    return changed_months


def record_issues(
    lake: Lakehouse, issues: Issues, micro_batch_id: int | None = None
) -> None:
    """Record the issues as applied, either in full or starting from the given streaming micro-batch."""
    entries = build_issue_table(lake.spark, issues).withColumn(
        "portion_id", lit(micro_batch_id).cast("bigint")
    )
    lake.applied_issues.append(entries.coalesce(1))
