"""Streaming job that applies republished months to Bronze and the staging table."""

from pyspark.sql import DataFrame

from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.plans.reissues import (
    build_issue_table,
    get_latest_issues,
    record_issues,
    filter_by_issues,
)
from meterhouse.schemas import BATCH_SCHEMA, REISSUED_TRIPS_SCHEMA
from meterhouse.sources.progress import Stage
from meterhouse.streaming.job import StreamingJob
from meterhouse.warehouse.staging import describe_batches


class ReissueStream(StreamingJob):
    """Keeps the rows received so far for each month's latest issue (version) in Bronze, and stages the valid ones.

    An issue may span micro-batches and arrive out of order. The first rows of a newer issue overwrite their month,
    and later rows of that issue are appended. Older issues are skipped, as is any issue that `republish` has already
    applied in full. A changed month is marked as raw, so `resume` reprocesses it through the downstream layers.
    """

    name = "replace_batches"
    arriving_columns = REISSUED_TRIPS_SCHEMA

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lake = self.lake
        issue_log_df = self.lake.applied_issues.read()
        # Exclude this micro-batch's own log entries so that a replay makes the same decisions as the first attempt.
        applied_issues = get_latest_issues(
            issue_log_df.where(f"NOT portion_id <=> {batch_id}")
        )
        open_issues = (
            applied_issues.items()
            - get_latest_issues(issue_log_df.where("portion_id IS NULL")).items()
        )
        incoming_issues = get_latest_issues(batch_df)
        new_issues = {
            month: issue_no
            for month, issue_no in incoming_issues.items()
            if month not in applied_issues or issue_no > applied_issues[month]
        }
        continued_issues = dict(incoming_issues.items() & open_issues)

        lake.progress.step_back([*new_issues, *continued_issues], Stage.RAW)
        if new_issues:
            overwrite_df = filter_by_issues(batch_df, new_issues)
            lake.bronze.store(overwrite_df)
            lake.staging.replace(
                filter_valid_trips(overwrite_df, self.rules), new_issues
            )
            record_issues(lake, new_issues, batch_id)
        if continued_issues:
            append_df = filter_by_issues(batch_df, continued_issues)
            lake.bronze.append(append_df, self.workspace(batch_id, "raw"))
            staged_trips = lake.staging.prepare(
                filter_valid_trips(append_df, self.rules),
                self.workspace(batch_id, "staging"),
            )
            lake.staging.commit(staged_trips)

    def monthly_totals(self) -> DataFrame:
        """Return each republished month's latest issue, staged row count and revenue, even if it has no valid rows."""
        issues = get_latest_issues(self.lake.applied_issues.read())
        totals_df = build_issue_table(self.spark, issues).join(
            describe_batches(self.lake.staging, issues), list(BATCH_SCHEMA)
        )
        return totals_df.selectExpr(
            *BATCH_SCHEMA, "issue_no", "rows_loaded AS staged_rows", "revenue"
        )
