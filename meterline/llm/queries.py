"""Queries that run each operator with its production settings on the tables in a data directory.

Each report has one narrow row per document or page. Texts are replaced by digests so that runs
can be compared cheaply. Call the operators directly to get the full texts and spans.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from meterline.llm.byte_dedup import remove_repeated_bytes
from meterline.llm.decontamination import find_contamination
from meterline.llm.documents import words
from meterline.llm.fingerprints import fingerprint_documents
from meterline.llm.language import identify_languages, train_language_model
from meterline.llm.licenses import distinct_labels, scan_licenses
from meterline.llm.minhash import MinHash
from meterline.llm.mixing import Mixture, allocate_words
from meterline.llm.near_duplicates import group_near_duplicates
from meterline.llm.secret_scan import PATTERN_KINDS, scan_secrets
from meterline.llm.substring_dedup import remove_repeated_words
from meterline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlPolicy,
    UrlRule,
    classify_urls,
    url_path,
)
from meterline.sources.tables import read_table

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), total_share=1.5, max_epochs=2)

CRAWL_POLICY = UrlPolicy(
    rules=(
        UrlRule(ALLOW, "org", "/"),
        UrlRule(BLOCK, "example.org", "/es/"),
        UrlRule(BLOCK, "example.org", "/en/1"),
        UrlRule(ALLOW, "com", "/fr/"),
        UrlRule(BLOCK, "com", "/de/"),
    )
)

# Names of the three most common licenses. These are reported regardless of context.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def get_query_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. Not available for every query."""
    return files(__package__).joinpath("sql", f"{query_name}.sql").read_text()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture."""
    allocations = allocate_words(
        read_table(spark, data_dir, "documents"), TRAINING_MIXTURE
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained without the 25% `held_out` split."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences found in an earlier document."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    tokenized = deduplicated.select(
        "doc_id", "n_removed", words(col("kept_text")).alias("words")
    )
    return tokenized.select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen earlier in the corpus."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        (octet_length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose 3-word shingle similarity is at least 85%."""
    minhash = MinHash(shingle_words=3, threshold=0.85, bands=40, band_rows=7)
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"), minhash)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and highest similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        "matches",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and where it mentions any of the `BASE_PHRASES`."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "detections", lambda detection: detection.phrase.isin(*BASE_PHRASES)
    )
    labels = sort_array(array_union("licenses", base_matches["label"]))
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start_word"]).alias("first_word"),
        array_max(base_matches["start_word"]).alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join(labels, ",").alias("labels"),
        "score",
        "licenses",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether to crawl each page. A page is bad if its document is low-quality or toxic.

    The last segment of a page's URL path is its document id, which is the join key for the labels.
    """
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    doc_id = regexp_extract(url_path(col("url")), r"/(\d+)(?:\.html?|/)?$", 1).try_cast(
        "long"
    )
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labeled_urls = pages.select("url", doc_id.alias("doc_id")).join(
        labels.select("doc_id", is_bad.alias("is_bad")), "doc_id"
    )
    result = classify_urls(pages, labeled_urls, CRAWL_POLICY)
    return result.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and approximate distinct shingle count."""
    fingerprints = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return fingerprints.select("doc_id", "fingerprint", "distinct_shingles")


REPORTS = {
    report.__name__: report
    for report in (
        language_id,
        url_verdicts,
        license_scan,
        secret_spans,
        document_fingerprints,
        near_duplicate_groups,
        substring_dedup,
        suffix_array_dedup,
        benchmark_contamination,
        source_mix,
    )
}
