"""Build a training mixture from raw documents in five stages.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns. Edge cases are handled as documented by each operator: texts that are
null or contain no letters are dropped in the first stage, and duplicate rows in the second.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from meterline.llm.decontamination import drop_contaminated
from meterline.llm.language import filter_by_language_score, train_language_model
from meterline.llm.mixing import mix_sources
from meterline.llm.near_duplicates import drop_near_duplicates
from meterline.llm.queries import TRAINING_MIXTURE
from meterline.llm.secret_scan import redact_secrets
from meterline.llm.stages import stored
from meterline.session import build_session
from meterline.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts that are mostly in one of the corpus' labelled languages.

    A document's own label is ignored when scoring it and may be null. If no text is labelled,
    there is no training data, so all texts containing a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language_score(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of near duplicates. Texts without words all stay."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute `n_chars`. Null texts stay null."""
    return _with_lengths(redact_secrets(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, adding `epoch` and `n_words` columns."""
    return _with_lengths(mix_sources(docs, TRAINING_MIXTURE))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secret_scan", blank_out_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="a folder with documents and a benchmark"
    )
    parser.add_argument(
        "--result", required=True, help="a new folder for the mixture, as Parquet"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.result)
