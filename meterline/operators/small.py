"""Size-based broadcast join hints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from meterline.sources.files import Location

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_MAX_FILES_TO_MEASURE = 64


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if its input files total at most `max_bytes`.

    Anything else, including a table with too many files to measure, is left to Spark, which
    shuffles both sides and splits skewed join partitions.
    """
    files = df.inputFiles()
    if not 0 < len(files) <= _MAX_FILES_TO_MEASURE:
        return df
    total_bytes = sum(Location.of_uri(df.sparkSession, uri).size() for uri in files)
    return broadcast(df) if total_bytes <= max_bytes else df
