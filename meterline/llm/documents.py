"""Input contract for document operators, and helpers for joining their results back.

A document DataFrame has an integer `doc_id` and a string `text`. Unless an operator documents
otherwise:

- every input row is returned once, with its original columns plus the operator's output columns;
- an output column replaces any input column of the same name (case-insensitive), and no other
  name collisions occur;
- null text is treated as an empty string;
- each text is processed in full, using up to about 40 times its size in working memory;
- unique ids are recommended but not required: null ids sort last, duplicate ids tie in the sort
  order, and rows with the same id and text get the same results;
- empty input produces an empty result with the same output columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from meterline.llm.stages import stored
from meterline.operators.keys import KeySet

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Join key for attaching results to documents. The text digest disambiguates duplicate ids.
ROW_KEY = ["doc_id", "digest"]

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return text that is safe to decode, with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def ordering_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `ROW_KEY` columns and `text`, all non-null."""
    return docs.select(*_row_key(), text_or_empty().alias("text"))


def words(text: Column, pattern: str = WORD) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def consecutive_elements(array: Column, start: Column, length: int) -> list[Column]:
    """Return `length` elements from `start`, with nulls past the end of the array.

    Avoids `slice`, which copies the whole array when used inside a lambda.
    """
    return [get(array, start + offset) for offset in range(length)]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "_result")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def with_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, lookup_key: str
) -> tuple[DataFrame, str]:
    """Left-join a lookup table with one row per key, avoiding column name collisions.

    Returns the DataFrame with one added column, and that column's name. The column holds the
    matching lookup row as a struct, or null if there is no match.
    """
    result_col = unique_column_name(df, "_found")
    key_col = unique_column_name(df, "_key")
    packed = lookup.select(
        col(lookup_key).alias(key_col), F.struct(*lookup.columns).alias(result_col)
    )
    return df.join(packed, key == col(key_col), "left").drop(key_col), result_col


def join_doc_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join `results` using `with_lookup`. Requires at most one result per `ROW_KEY`."""
    keyed_results = results.withColumn("row_key", F.struct(*ROW_KEY))
    return with_lookup(docs, F.struct(*_row_key()), keyed_results, "row_key")


def join_sparse_doc_results(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, str]:
    """Like `join_doc_results`, but optimised for when most documents have no result.

    A pre-filter lets those documents bypass the join and avoid the shuffle.
    """
    results = stored(results, "findings")
    keys = KeySet(results.select(xxhash64(*ROW_KEY).alias("hash")), "hash")
    packed = docs.select(
        F.struct("*").alias("row"), xxhash64(*_row_key()).alias("hash")
    )
    candidates, unmatched = (subset.select("row.*") for subset in keys.sift(packed))
    joined, result_col = join_doc_results(candidates, results)
    return joined.union(unmatched.withColumn(result_col, lit(None))), result_col


def _row_key() -> list[Column]:
    return [ordering_id().alias("doc_id"), xxhash64(text_or_empty()).alias("digest")]
