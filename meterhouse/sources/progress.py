"""Persist each month's pipeline stage so that an interrupted run can be resumed."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from enum import IntEnum
from functools import cached_property

from pyspark.sql import SparkSession

from meterhouse.months import Month
from meterhouse.sources.filesystem import Folder


class Stage(IntEnum):
    """The last pipeline stage completed for a month."""

    RAW = 0
    CLEANED = 1
    LOADED = 2
    MODELLED = 3
    SUMMARISED = 4


class StageOrderError(RuntimeError):
    """Raised before a stage makes any changes if its input for `months` is incomplete or missing."""

    def __init__(self, message: str, months: Collection[Month]):
        super().__init__(f"{message}: {', '.join(map(str, sorted(months)))}")
        self.problem = message
        self.months = months


def require_months(
    months: Iterable[Month], available_months: Iterable[Month], message: str
) -> None:
    """Raise if any of `months` is missing, since reading it as empty would erase a step's existing output."""
    if missing_months := set(months) - set(available_months):
        raise StageOrderError(message, missing_months)


class ProgressTracker:
    """Tracks each month with an empty marker file, such as `2026-06.LOADED`. No marker means no completed stage.

    A stage transition renames the marker, so an interruption leaves either the old stage or the new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def stages(self) -> dict[Month, Stage]:
        """Return the recorded stage of each tracked month, in chronological order."""
        markers = (
            name.split(".", 1) for name in sorted(self._folder.glob("????-??.*"))
        )
        return {
            Month.parse(month): Stage[stage]
            for month, stage in markers
            if stage in Stage.__members__
        }

    def reached(self, month: Month) -> Stage:
        return self.stages().get(month, Stage.RAW)

    def record(self, months: Iterable[Month], stage: Stage) -> None:
        stages = self.stages()
        for month in set(months):
            if month not in stages:
                self._folder.write_text(f"{month}.{stage.name}", "")
            elif stages[month] != stage:
                self._folder.move(
                    f"{month}.{stages[month].name}", f"{month}.{stage.name}"
                )

    def step_back(self, months: Iterable[Month], stage: Stage) -> None:
        """Invalidate all stages downstream of `stage` for the given months."""
        stages = self.stages()
        self.record(
            [month for month in months if stages.get(month, Stage.RAW) > stage], stage
        )

    def require(self, months: Collection[Month], stage: Stage) -> None:
        """Raise `StageOrderError` if any of `months` has not completed `stage`."""
        stages = self.stages()
        completed_months = [
            month for month in months if stages.get(month, Stage.RAW) >= stage
        ]
        require_months(months, completed_months, f"Not yet {stage.name.lower()}")

    @contextmanager
    def advancing(self, months: Collection[Month], stage: Stage) -> Iterator[None]:
        """Require the previous stage and reset `months` to it, then record `stage` if the block succeeds."""
        previous_stage = Stage(stage - 1)
        self.require(months, previous_stage)
        self.step_back(months, previous_stage)
        yield
        self.record(months, stage)
