"""File-based leases that allow one writer per output folder and need no cleanup after a crash.

Each run writes its own lease file in the folder and then checks for others. If two runs start
concurrently, at least one sees the other's lease and backs off. The holder renews its lease with a
heartbeat; the lease of a killed run expires and is then ignored. If the holder cannot renew its
lease, its Spark jobs are cancelled well before another run could acquire the folder.
"""

import logging
import posixpath
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

from meterline.errors import OutputBusyError
from meterline.sources.files import Location, ManagedLocation

log = logging.getLogger(__name__)

CLAIMS_FOLDER = "_claims"
STALE_AFTER_SECONDS = 180
_CANCEL_EVERY_SECONDS = 0.05


@contextmanager
def exclusive_use(
    spark: SparkSession, folder: str, stale_after: float = STALE_AFTER_SECONDS
) -> Iterator[None]:
    """Hold an exclusive lease on the folder for the duration of a `with` block.

    Raises `OutputBusyError` if another run holds the lease or this run loses it.
    """
    lease_dir = posixpath.join(folder, CLAIMS_FOLDER)
    lease_file = ManagedLocation(spark, lease_dir, "run")
    lease_file.write_text(spark.sparkContext.applicationId)
    heartbeat = _Heartbeat(spark.sparkContext, lease_file, stale_after)
    heartbeat.start()
    spark.sparkContext.addJobTag(lease_file.name)
    try:
        mtimes = Location(spark, lease_dir).modification_times()
        now = mtimes.pop(lease_file.name)
        if active_leases := [
            name for name, mtime in mtimes.items() if now - mtime < stale_after
        ]:
            raise OutputBusyError(f"{folder} is in use by {', '.join(active_leases)}")
        yield
    finally:
        spark.sparkContext.removeJobTag(lease_file.name)
        heartbeat.released.set()
        heartbeat.join()
        lease_file.remove()
        if heartbeat.is_lost:
            raise OutputBusyError(f"could not keep the claim on {folder}")


class _Heartbeat(threading.Thread):
    def __init__(
        self, context: SparkContext, lease_file: ManagedLocation, stale_after: float
    ):
        super().__init__(daemon=True)
        self._spark_context = context
        self._claim = lease_file
        self._stale_after = stale_after
        self.released = threading.Event()
        self.is_lost = False

    def run(self) -> None:
        renewed_at = time.monotonic()
        while not self.is_lost and not self.released.wait(self._stale_after / 6):
            try:
                self._claim.write_text(self._spark_context.applicationId)
            except Py4JJavaError:
                log.warning(
                    "could not renew the claim %s", self._claim.path, exc_info=True
                )
                self.is_lost = time.monotonic() - renewed_at > self._stale_after / 2
            else:
                self.is_lost = time.monotonic() - renewed_at > self._stale_after
                renewed_at = time.monotonic()
        while self.is_lost and not self.released.wait(_CANCEL_EVERY_SECONDS):
            self._spark_context.cancelJobsWithTag(self._claim.name)
