"""Structured Streaming versions of the jobs, for data that arrives incrementally and possibly out of order."""

from meterhouse.streaming.cleaning import TripCleaningStream
from meterhouse.streaming.distinct import DistinctTripStream
from meterhouse.streaming.ingest import FileIngestStream, LandingFolderStream
from meterhouse.streaming.reissues import ReissueStream
from meterhouse.streaming.totals import DailyRevenueStream, HourlyZoneDemandStream

STREAMS = {
    job.name: job
    for job in (
        FileIngestStream,
        LandingFolderStream,
        TripCleaningStream,
        ReissueStream,
        HourlyZoneDemandStream,
        DailyRevenueStream,
        DistinctTripStream,
    )
}
