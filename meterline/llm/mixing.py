"""Mix sources to target weights with exact word counts, using only DataFrame functions.

Each source gets a word budget. Its documents are ordered by a seeded hash and repeated for as many
full epochs as fit in the budget. The final epoch ends where the cumulative word count reaches the
remaining budget, truncating a document if necessary.

Only keys and sizes are sorted. Each source reduces to a single cutoff, so texts are shuffled only
if there are too many sources to broadcast the cutoffs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from meterline.llm.documents import (
    WORD,
    ordering_id,
    unique_column_name,
    text_or_empty,
    with_lookup,
    words,
)
from meterline.llm.prefix_sums import with_prefix_sums
from meterline.llm.stages import materialize_lookup, stored


@dataclass(frozen=True)
class Mixture:
    """Source weights and sampling limits for a corpus.

    `weights` maps sources to weights, and unlisted sources get weight 0. It may also be a sequence,
    which is assigned cyclically to the sources in code point order, nulls last. The total budget is
    `total_share` times the corpus word count. Each source is capped at `max_epochs` times its own
    word count, and any excess is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or not all(
            x >= 0 for x in (*values, self.total_share, self.max_epochs)
        ):
            raise ValueError("a mixture needs weights, and no negative numbers")


def allocate_words(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and the words `taken`.

    `taken` includes repeats and sums to the rounded target within each source. A null `source` is
    treated as a separate source, and a null or empty text has size 0. The result is deterministic.
    Duplicate rows (same id, text and source) get equal allocations; if the cutoff falls on them,
    the source falls short of its target by less than one word per duplicate.
    """
    sample_col = unique_column_name(docs, "_draw")
    keyed_docs = docs.withColumn(sample_col, _sampling_key(mixture.seed))
    samples = (
        keyed_docs.select(f"{sample_col}.*")
        .groupBy("source_key", "key", "size")
        .count()
    )
    samples = stored(
        samples.withColumn("words", col("size") * col("count")), "mixture-draws"
    )
    cutoffs = materialize_lookup(
        _find_cutoffs(samples, _compute_source_budgets(samples, mixture)),
        "mixture-cuts",
    )
    joined, lookup_col = with_lookup(
        keyed_docs, col(sample_col)["source_key"], cutoffs, "source_key"
    )
    return joined.withColumns(
        _allocation_columns(col(sample_col), col(lookup_col))
    ).drop(sample_col, lookup_col)


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed corpus: one row per document and zero-based `epoch`, with its `n_words`.

    The text at a source's cutoff is truncated after its last allocated word. Documents with no
    allocated words, including all null and empty ones, are dropped. See `allocate_words` for the
    allocation rules.
    """
    rows = docs.select(struct("*").alias("row"), "doc_id", "text", "source")
    taken = col("taken")
    size = col("size")
    epoch = col("epoch")
    n_words = least(size, taken - epoch * size)
    spaced_words = words(col("text"), rf"\G[\x20\x09-\x0D]*+{WORD}")
    truncated = array_join(F.slice(spaced_words, 1, n_words.cast("int")), "")
    result = (
        col("row")
        .withField("text", when(n_words < size, truncated).otherwise(col("text")))
        .withField("epoch", epoch)
        .withField("n_words", n_words)
    )
    epochs = when(taken > 0, sequence(lit(0), expr("(taken - 1) div size")))
    exploded = allocate_words(rows, mixture).withColumn("epoch", explode(epochs))
    return exploded.select(result.alias("result")).select("result.*")


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts by source, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _sampling_key(seed: int) -> Column:
    return struct(
        _source_key(col("source")).alias("source_key"),
        xxhash64(lit(seed), ordering_id(), text_or_empty()).alias("key"),
        F.size(words(text_or_empty())).cast("long").alias("size"),
    )


def _compute_source_budgets(samples: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target word count, split into full epochs and a remainder."""
    sizes = samples.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    sources = stored(_with_weights(sizes, mixture.weights), "mixture-sources")
    sources = sources.withColumn("cap", col("source_size") * float(mixture.max_epochs))
    target = least(
        "cap", col("weight") * _words_per_weight(sources, mixture.total_share)
    )
    return sources.withColumn("target", target).selectExpr(
        "source_key",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            (_source_key(lit(name)), lit(float(w))) for name, w in weights.items()
        ]
        source_weight = try_element_at(create_map(*chain(*entries)), "source_key")
        return sizes.withColumn("weight", coalesce(source_weight, lit(0.0)))
    counted = sizes.withColumns({"corpus": lit(0), "sources": lit(1)})
    ranked = with_prefix_sums(counted, "corpus", ["source_key"], ["sources"])
    weight_array = lit([float(weight) for weight in weights])
    weight_index = (col("sources_before") % len(weights)).cast("int")
    return ranked.select(*sizes.columns, weight_array[weight_index].alias("weight"))


def _words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Find the water-filling level at which `min(cap, weight * level)` sums to the total budget.

    Sources reach their caps in order of `cap / weight`. Each source gives a candidate level by
    assuming that all earlier sources are capped. Every candidate is a lower bound and one is exact,
    so the solution is their maximum.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    weighted = sources.filter("weight > 0").selectExpr(
        "0 AS corpus", "cap / weight AS full_at", "source_key", "cap", "weight"
    )
    cumulative = with_prefix_sums(
        weighted, "corpus", ["full_at", "source_key"], ["cap", "weight"]
    )
    uncapped_weight = greatest(total_weight - col("weight_before"), "weight")
    level = (total_share * total_words - col("cap_before")) / uncapped_weight
    return cumulative.agg(F.max(level)).first()[0]


def _find_cutoffs(samples: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add to each budget the sampling key where its last epoch ends and the words taken there."""
    budgets = materialize_lookup(budgets, "mixture-budgets")
    cumulative = with_prefix_sums(samples, "source_key", ["key", "size"], ["words"])
    cutoffs = (
        stored(cumulative, "mixture-totals")
        .join(budgets, "source_key")
        .filter("words_before <= rest AND rest < words_before + words")
        .selectExpr(
            *budgets.columns,
            "struct(key, size) AS cut",
            "(rest - words_before) div count AS part",
        )
    )
    return cutoffs.unionByName(
        budgets.filter("source_size = 0"), allowMissingColumns=True
    )


def _allocation_columns(sample: Column, budget: Column) -> dict[str, Column]:
    size = sample["size"]
    sort_key = struct(sample["key"].alias("key"), size.alias("size"))
    last_epoch_words = when(sort_key < budget["cut"], size).when(
        sort_key == budget["cut"], budget["part"]
    )
    return {
        "size": size,
        "source_size": budget["source_size"],
        "target": budget["target"],
        "taken": budget["epochs"] * size + last_epoch_words.otherwise(0),
    }
