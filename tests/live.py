"""Test helpers for supplying input to streaming jobs and monitoring them."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from embergrid.sources.tables import stream_parquet
from tests.support import write_file

HIGH, MIDDLING, LOW = ({"t": 70.0, "h": 90.0, "w": wind} for wind in (30.0, 14.5, 5.0))
OTHER_POSITION = (45.62, -78.03)


class FileStreamSource:
    """An input directory whose files are streamed in write order, one per micro-batch."""

    def __init__(self, spark, folder: Path, table: str = "stream_records"):
        self.spark = spark
        self.folder = folder / "inbox"
        self.table = table
        self.files = 0

    def land(self, *batches):
        for rows in batches:
            self.files += 1
            temp_path = self.folder / ".draft"
            write_file(temp_path, rows, self.table)
            os.utime(temp_path, (1_700_000_000 + self.files,) * 2)
            temp_path.rename(self.folder / f"{self.files}.parquet")
        return stream_parquet(
            self.spark, str(self.folder), self.table, {"maxFilesPerTrigger": "1"}
        )


@contextmanager
def running(spark, job, *args):
    """Run a job in a background thread and stop all active streaming queries on exit."""
    with ThreadPoolExecutor(1) as pool:
        try:
            yield pool.submit(job, *args)
        finally:
            for query in spark.streams.active:
                query.stop()


def wait_until(condition, job):
    deadline = time.monotonic() + 120
    while not (result := condition()):
        assert time.monotonic() < deadline and not job.done()
        time.sleep(0.1)
    return result
