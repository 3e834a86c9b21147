"""Stream valid trips into a table partitioned by file month, with inline small-file compaction.

The stream is the table's only writer and compacts between micro-batches, so no append can be lost.
"""

import posixpath
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.sources.compaction import CHANGES_PER_COMPACTION, compact
from meterline.sources.sinks import rebalance_by
from meterline.sources.tables import create_inline_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir
from meterline.streaming.arrivals import run_available_now, replay_trips
from meterline.streaming.batches import checkpointed_writer, is_batch_committed

MONTHLY_TRIPS = "monthly_trips"


class MonthlyTrips:
    """The monthly trips table. Readers see each row exactly once, even during compaction."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self.table = VersionedTable(
            spark, posixpath.join(output_dir, MONTHLY_TRIPS), "file_month"
        )

    def writer(
        self,
        trips: DataFrame,
        rules: TripRules = DEFAULT_RULES,
        batches_per_merge: int = CHANGES_PER_COMPACTION,
    ) -> DataStreamWriter:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if not is_batch_committed(self.table, batch_id):
                self._append(batch, batch_id)
            if (batch_id + 1) % batches_per_merge == 0:
                compact(self.table)

        valid = trips.filter(rules.is_kept())
        return checkpointed_writer(valid, self._output_dir, MONTHLY_TRIPS).foreachBatch(
            write_batch
        )

    def summary(self) -> DataFrame:
        """Return monthly row and trip counts, total fares, and appended and current file counts."""
        trips = self.table.read().select("file_month", "trip_id", "fare_amount")
        appended = self.table.notes["files_appended"]
        current = _count_files_by_month(trips)
        file_counts = create_inline_table(
            trips.sparkSession,
            [(month, appended[month], count) for month, count in current.items()],
            "month string, files_appended long, data_files long",
        )
        totals = trips.groupBy("file_month").agg(
            F.count("*").alias("trip_count"),
            count_distinct("trip_id").alias("distinct_trips"),
            F.sum("fare_amount").alias("total_fare"),
        )
        return totals.join(file_counts, expr("string(file_month) = month")).drop(
            "month"
        )

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        def build_metadata(written: DataFrame) -> dict:
            file_counts = Counter(
                self.table.notes.get("files_appended")
            ) + _count_files_by_month(written)
            return {"batch_id": batch_id, "files_appended": file_counts}

        self.table.append(rebalance_by(batch, "file_month"), build_metadata)


def monthly_trips_writer(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append valid trips, with all columns, to monthly partitions. Compact every twelve batches."""
    return MonthlyTrips(trips.sparkSession, output_dir).writer(trips)


def stream_table_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches_per_merge: int = 2,
    reader_grace_seconds: int = 30,
) -> DataFrame:
    """Stream valid trips into monthly partitions with compaction, and return a monthly summary.

    Before exiting, the job gives readers of older versions `reader_grace_seconds` to finish, then
    deletes the files it replaced. It skips the wait if `output_dir` is unset, since a new scratch
    directory has no readers.
    """
    grace_seconds = reader_grace_seconds if output_dir else 0
    output_dir = resolve_output_dir(spark, output_dir)
    monthly_trips = MonthlyTrips(spark, output_dir)
    trips = replay_trips(spark, data_dir, output_dir, MONTHLY_TRIPS)
    run_available_now(monthly_trips.writer(trips, batches_per_merge=batches_per_merge))
    compact(monthly_trips.table)
    monthly_trips.table.expire(grace_seconds, wait=True)
    return monthly_trips.summary()


def _count_files_by_month(df: DataFrame) -> Counter:
    return Counter(
        path.split("/")[-2].removeprefix("file_month=") for path in df.inputFiles()
    )
