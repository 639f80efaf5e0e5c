"""Write partitioned Parquet with memory usage independent of the number of rows per task.

By default, a task sorts all its rows by partition before writing, which takes about ten times their Parquet size
in memory. With concurrent writers, it keeps one file open per partition and buffers one row group per file.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Their product caps a task's write buffer. With more partitions, Spark sorts the remaining rows and may spill.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 8 << 20

_lock = Lock()
_running_writes = Counter()


@contextmanager
def keeping_files_open(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers so partitioned writes skip the sort, unless the session already sets a limit.

    Spark reads the setting at both planning and execution time, so it is only unset after the last concurrent
    write finishes.
    """
    java_session = spark._jsparkSession
    with _lock:
        owns_setting = (
            java_session in _running_writes
            or spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _running_writes[java_session] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _running_writes[java_session] -= 1
                if not _running_writes[java_session]:
                    del _running_writes[java_session]
                    spark.conf.unset(MAX_OPEN_FILES_SETTING)
