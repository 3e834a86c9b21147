"""Compact the small files created by frequent appends to a partitioned `VersionedTable`."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, regexp_extract

from meterline.sources.sinks import DEFAULT_ROWS_PER_FILE
from meterline.sources.versioned import VersionedTable

# Two hours of ten-minute batches.
CHANGES_PER_COMPACTION = 12

_PARTITIONS_PER_WRITE = 32


def compact(table: VersionedTable, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Compact each partition so that at most one file has fewer than `rows_per_file / 2` rows.

    Only partitions changed since the last compaction are scanned. If one has multiple small files,
    the folders containing them are rewritten. Each batch is committed atomically, so readers always
    see every row exactly once, and an interrupted batch leaves the table unchanged.
    """
    new_folders = table.folders_added_after(table.notes.get("compact_as_of", 0))
    changed_df = table.read(
        {table.partition_of_folder[folder] for folder in new_folders}
    )
    folders_by_partition = defaultdict(list)
    for folder in _find_compaction_candidates(changed_df, rows_per_file).collect():
        folders_by_partition[table.partition_of_folder[folder.name]].append(folder)
    groups = [
        group
        for group in folders_by_partition.values()
        if sum(f.small_files for f in group) > 1
    ]
    for offset in range(0, len(groups), _PARTITIONS_PER_WRITE):
        batch = groups[offset : offset + _PARTITIONS_PER_WRITE]
        compacted_df = reduce(
            DataFrame.union,
            (
                _repartition_for_compaction(table, group, rows_per_file)
                for group in batch
            ),
        )
        metadata = {"last_merge": table.version + 1}
        if batch[-1] is groups[-1]:
            metadata["compact_as_of"] = table.version + 1
        table.replace_folders(
            compacted_df, [f.name for group in batch for f in group], metadata
        )


def last_merge(table: VersionedTable) -> int:
    """Return the version committed by the latest compaction, or 0 if there has been none."""
    return table.notes.get("last_merge", 0)


def compact_if_needed(table: VersionedTable) -> None:
    """Compact every `CHANGES_PER_COMPACTION` versions. Writers call this after each commit."""
    if table.version % CHANGES_PER_COMPACTION == 0:
        compact(table)


def _find_compaction_candidates(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return `name`, `rows` and `small_files` per folder with small files, reading only footers."""
    file_row_counts = df.groupBy("_metadata.file_path").count()
    folder_name = regexp_extract("file_path", "([^/]+/[^/]+)/[^/]+$", 1).alias("name")
    small_file_count = count_if(2 * col("count") < rows_per_file).alias("small_files")
    folder_stats = file_row_counts.groupBy(folder_name).agg(
        F.sum("count").alias("rows"), small_file_count
    )
    return folder_stats.filter("small_files > 0")


def _repartition_for_compaction(
    table: VersionedTable, folders: list[Row], rows_per_file: int
) -> DataFrame:
    """Repartition for one file if the rows fit, else for equal files at about 75% of the limit."""
    row_count = sum(folder.rows for folder in folders)
    file_count = (
        1
        if row_count <= rows_per_file
        else max(round(row_count / (0.75 * rows_per_file)), 2)
    )
    return table.read_folders([folder.name for folder in folders]).repartition(
        file_count
    )
