"""Grouping near duplicates with b-bit MinHash.

Documents with equal shingle sets are collapsed first. The others are candidates if they share a
band. A candidate must pass the estimate from the packed signatures, and is then confirmed on the
full sets. A bucket's pairs are never listed, and no bucket is capped:

1. Each member is compared with its bucket's first. That joins most groups, in linear work.
2. Buckets that still hold several groups are cut into tiles of bounded size, which compare members
   of different groups only, and return just enough links to connect what belongs together.

A passage that very many documents share fills some buckets with documents that are otherwise
unrelated. Before such a bucket is tiled, those that have too much text of their own leave it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from meterline.llm import buffers
from meterline.llm.components import connected_components
from meterline.llm.documents import (
    ROW_KEY,
    keyed_texts,
    join_doc_results,
    join_sparse_doc_results,
)
from meterline.llm.minhash import MinHash
from meterline.llm.stages import materialize_lookup, stored
from meterline.operators.keys import KeySet

# A tile holds two blocks of about this many shingles. Each document counts as at least
# _MIN_SHINGLES, which also bounds the number of pairs.
BLOCK_SHINGLES = 500_000
_MIN_SHINGLES = 2000

# A bucket is hot if more than this many blocks would need pairwise comparison.
_HOT_BUCKET_BLOCKS = 4

_SIGNATURE_SCHEMA = "doc_id long, digest long, n_shingles long, set_hash long, signature binary, bands array<long>"
_CANDIDATE_SCHEMA = (
    "tile long, slot long, doc_id long, digest long, component long, partners binary"
)
_SHINGLE_SCHEMA = "doc_id long, digest long, component long, shingle long"
_EDGE_SCHEMA = "one long, other long"


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Cluster near duplicates, adding `n_shingles`, `component_id` and `kept`.

    Documents share an edge if the Jaccard similarity of their shingle sets reaches the threshold. A
    component is identified by its smallest id, and that document is kept. A text without words has
    no shingles and no edges. A row with a null id is skipped: it is kept, with 0 shingles and a
    null component. Rows with the same id share their edges, except that a row whose shingle set
    also occurs under a smaller id joins only that id's component. `block_shingles` affects only how
    the work is partitioned.
    """
    joined, result_col = join_doc_results(
        docs, _assign_components(docs, minhash, block_shingles)
    )
    component = coalesce(col(result_col)["component"], col("doc_id").cast("long"))
    new_columns = {
        "n_shingles": coalesce(col(result_col)["n_shingles"], lit(0)),
        "component_id": component,
        "kept": component.eqNullSafe(col("doc_id")),
    }
    return joined.withColumns(new_columns).drop(result_col)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the kept rows unchanged, deduplicated by id and text unless the text has no words."""
    memberships = _assign_components(docs, minhash, BLOCK_SHINGLES)
    duplicates = memberships.filter("component != doc_id OR rows > 1").drop(
        "n_shingles"
    )
    joined, result_col = join_sparse_doc_results(docs, duplicates)
    deduplicated = joined.filter(
        col(result_col)["component"] == col("doc_id")
    ).dropDuplicates([result_col])
    return joined.filter(col(result_col).isNull()).union(deduplicated).drop(result_col)


def _assign_components(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return `n_shingles`, `component` and the count of `rows` for each `ROW_KEY` with shingles."""
    texts = keyed_texts(docs.filter(col("doc_id").isNotNull()))
    signatures = stored(
        texts.mapInArrow(partial(_compute_signatures, minhash), _SIGNATURE_SCHEMA),
        "signatures",
    )
    set_key = ["set_hash", "signature"]
    first_doc = F.min(struct(*ROW_KEY, "n_shingles", "bands")).alias("first")
    distinct_sets = stored(
        signatures.groupBy(set_key).agg(first_doc).select(*set_key, "first.*"), "sets"
    )

    members = _bucket_members(distinct_sets)
    candidate_ids = KeySet(
        stored(members.select("doc_id").distinct(), "candidate-ids"), "doc_id"
    )
    texts = stored(candidate_ids.candidates_in(texts), "candidate-texts")
    sketches = candidate_ids.candidates_in(distinct_sets)
    initial_components = connected_components(
        _find_leader_edges(members, sketches, texts, minhash)
    )
    followers = _non_leader_members(
        members, sketches, initial_components, block_shingles
    )
    tiles = _build_tiles(*_prune_hot_buckets(followers, texts, minhash))
    components = connected_components(
        _links_in_tiles(tiles, texts, minhash).union(initial_components)
    )

    return (
        signatures.join(
            distinct_sets.select(*set_key, col("doc_id").alias("node")), set_key
        )
        .join(components, "node", "left")
        .groupBy(*ROW_KEY, "n_shingles")
        .agg(
            F.min(coalesce("component", "node")).alias("component"),
            count("*").alias("rows"),
        )
    )


def _compute_signatures(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in buffers.text_slices(batch["text"], 2 * buffers.SLICE_BYTES):
            sets = minhash.shingle_sets(batch["text"][chunk])
            rows = np.flatnonzero(sets.lengths)
            if not len(rows):
                continue
            sets = sets.take(rows)
            minima = minhash.minima(sets)
            band_bounds = np.arange(len(rows) + 1) * minhash.bands
            columns = {
                **{name: batch[name][chunk].take(rows) for name in ROW_KEY},
                "n_shingles": sets.lengths,
                "set_hash": np.add.reduceat(sets.values, sets.bounds[:-1]).view(
                    np.int64
                ),
                "signature": buffers.matrix_to_binary(minhash.signatures(minima)),
                "bands": pa.ListArray.from_arrays(
                    band_bounds, minhash.band_keys(minima).ravel()
                ),
            }
            yield pa.record_batch(columns)


def _bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with the smallest id as `leader`."""
    banded = distinct_sets.select("doc_id", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    shared_buckets = stored(buckets.filter("n > 1").drop("n"), "buckets")
    candidates = KeySet(shared_buckets, "bucket").candidates_in(banded)
    return stored(candidates.join(shared_buckets, "bucket"), "bucket-members")


def _find_leader_edges(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        for side in ("one", "other"):
            pairs = pairs.join(
                lookup.select("doc_id", column).toDF(side, f"{side}_{column}"), side
            )
        return pairs

    pairs = (
        members.filter("doc_id != leader")
        .select("doc_id", "leader")
        .toDF("one", "other")
    )
    candidates = join_both_sides(pairs.distinct(), sketches, "signature").mapInArrow(
        partial(_filter_candidate_pairs, minhash), _EDGE_SCHEMA
    )
    return join_both_sides(candidates, texts, "text").mapInArrow(
        partial(_verify_pairs, minhash), _EDGE_SCHEMA
    )


def _filter_candidate_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = buffers.binary_to_matrix(batch["one_signature"], np.uint64)
        right = buffers.binary_to_matrix(batch["other_signature"], np.uint64)
        yield batch.select(["one", "other"]).filter(minhash.may_be_similar(left, right))


def _verify_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in buffers.text_slices(batch["one_text"]):
            pairs = batch[chunk]
            left, right = (
                minhash.shingle_sets(pairs[f"{x}_text"]) for x in ("one", "other")
            )
            overlaps = [
                len(np.intersect1d(left.row(row), right.row(row), assume_unique=True))
                for row in range(len(pairs))
            ]
            is_similar = minhash.is_similar(
                np.array(overlaps), left.lengths, right.lengths
            )
            yield pairs.select(["one", "other"]).filter(is_similar)


def _non_leader_members(
    members: DataFrame, sketches: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Return non-leader bucket members with their sketch, `component` and `load` in blocks."""
    shingle_count = greatest("n_shingles", lit(_MIN_SHINGLES))
    enriched = sketches.join(components, col("doc_id") == col("node"), "left").select(
        *ROW_KEY,
        "signature",
        "bands",
        coalesce("component", "doc_id").alias("component"),
        least(shingle_count / block_shingles, lit(1.0)).alias("load"),
    )
    return members.filter("doc_id != leader").join(enriched, "doc_id")


def _find_unresolved_buckets(followers: DataFrame) -> DataFrame:
    """Return the buckets that span several components, with their block counts.

    In a large bucket, the largest component gets dedicated (uniform) blocks that are never compared
    with each other. One large component plus a few outliers therefore takes linear time.
    """
    component_loads = followers.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        count("*").alias("groups"),
        F.sum("load").alias("load"),
        F.max(struct("load", "component")).alias("largest"),
    )
    layouts = buckets.filter("groups > 1").selectExpr(
        "bucket",
        "largest.component AS largest",
        "greatest(ceil(load - largest.load), 1) AS mixed_blocks",
        "if(load <= 1, 0, ceil(largest.load)) AS uniform_blocks",
    )
    return materialize_lookup(layouts, "open-buckets")


def _prune_hot_buckets(
    followers: DataFrame, texts: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Drop hot-bucket members that cannot match, and return the rest with the unresolved buckets.

    A document's similarity to one in another component is at most the fraction of its shingles that
    occur outside its own component. Counting shingles across hot-bucket members gives this upper
    bound in linear time.
    """
    buckets = _find_unresolved_buckets(followers)
    hot_buckets = buckets.filter(col("mixed_blocks") > _HOT_BUCKET_BLOCKS)
    if not hot_buckets.count():
        return followers, buckets
    hot_members = followers.join(hot_buckets, "bucket", "left_semi").select(
        "bucket", *ROW_KEY, "component"
    )
    hot_members = stored(hot_members, "crowd")
    member_texts = hot_members.drop("bucket").distinct().join(texts, ROW_KEY)
    shingles = member_texts.mapInArrow(
        partial(_explode_shingles, minhash), _SHINGLE_SCHEMA
    )
    shingles = stored(shingles, "crowd-shingles")
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS shared")
    )
    shared_count = count("shared")
    bounds = (
        shingles.join(
            materialize_lookup(shingle_flags.filter("shared"), "shared-shingles"),
            "shingle",
            "left",
        )
        .groupBy(ROW_KEY)
        .agg(
            minhash.is_similar(shared_count, count("*"), shared_count).alias("may_link")
        )
    )
    unmatchable = materialize_lookup(
        hot_members.join(bounds.filter("NOT may_link"), ROW_KEY, "left_semi"), "loners"
    )
    remaining = followers.join(unmatchable, ["bucket", *ROW_KEY], "left_anti")
    return remaining, _find_unresolved_buckets(remaining)


def _explode_shingles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in buffers.text_slices(batch["text"]):
            sets = minhash.shingle_sets(batch["text"][chunk])
            rows = (
                batch[chunk]
                .drop_columns("text")
                .take(sets.rows_of(np.arange(len(sets.values))))
            )
            yield rows.append_column("shingle", pa.array(sets.values.view(np.int64)))


def _build_tiles(followers: DataFrame, buckets: DataFrame) -> DataFrame:
    """Group members into tiles that cover every pair in a bucket not yet compared or connected."""
    block = expr("""if(uniform_blocks > 0 AND component = largest,
              mixed_blocks + pmod(xxhash64(doc_id), uniform_blocks),
              pmod(xxhash64(doc_id), mixed_blocks))""")
    other_blocks = (
        "sequence(0, mixed_blocks + if(block < mixed_blocks, uniform_blocks, 0) - 1)"
    )
    earlier_bands = expr("slice(bands, 1, int(array_position(bands, bucket)) - 1)")
    member = struct(
        *ROW_KEY, "component", "block", "signature", earlier_bands.alias("bands")
    )
    return (
        followers.join(buckets, "bucket")
        .filter(array_contains("bands", col("bucket")))
        .withColumn("block", block)
        .withColumn("other", explode(expr(other_blocks)))
        .groupBy(
            expr(
                "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
            ),
            expr("block = other AS is_one_block"),
        )
        .agg(collect_list(member).alias("members"))
    )


def _links_in_tiles(tiles: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Find the edges within each tile, joining texts only for members of a candidate pair."""
    candidates = tiles.mapInArrow(
        partial(_find_tile_candidates, minhash), _CANDIDATE_SCHEMA
    )
    with_texts = stored(candidates, "tile-partners").join(texts, ROW_KEY)
    return with_texts.groupBy("tile").applyInArrow(
        lambda tile: _verify_tile_candidates(minhash, tile), _EDGE_SCHEMA
    )


def _find_tile_candidates(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate members, each with a bitmask of its possible matches later in the tile.

    A pair is compared only in its first shared band.
    """
    for batch in batches:
        for tile, is_one_block, member_list in zip(*batch.columns):
            members = pa.RecordBatch.from_struct_array(member_list.values)
            components = members["component"].to_numpy()
            blocks = members["block"].to_numpy()
            pair_mask = (blocks[:, None] != blocks) | is_one_block.as_py()
            pair_mask &= np.triu(components[:, None] != components)
            for keys in (
                members["bands"].flatten().to_numpy().reshape(len(members), -1).T
            ):
                pair_mask &= keys[:, None] != keys
            left, right = np.nonzero(pair_mask)
            signatures = buffers.binary_to_matrix(members["signature"], np.uint64)
            pair_mask[left, right] = minhash.may_be_similar(
                signatures[left], signatures[right]
            )
            slots = np.flatnonzero(pair_mask.any(0) | pair_mask.any(1))
            if len(slots):
                columns = {
                    "tile": pa.repeat(tile, len(slots)),
                    "slot": slots,
                    **{
                        name: members[name].take(slots)
                        for name in (*ROW_KEY, "component")
                    },
                    "partners": buffers.matrix_to_binary(
                        np.packbits(pair_mask[slots], axis=1)
                    ),
                }
                yield pa.record_batch(columns)


def _verify_tile_candidates(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected."""
    sets = minhash.shingle_sets(tile["text"].combine_chunks())
    shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets = buffers.Ragged(shingle_ids, sets.bounds)
    in_current_set = np.zeros(len(shingles), bool)
    bits = buffers.binary_to_matrix(tile["partners"].combine_chunks(), np.uint8)
    pair_mask = np.unpackbits(bits, axis=1).view(bool)[:, tile["slot"].to_numpy()]
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    for row in range(len(tile)):
        candidate_rows = np.flatnonzero(
            pair_mask[row] & (components != components[row])
        )
        if len(candidate_rows):
            current_set = sets.row(row)
            candidate_sets = sets.take(candidate_rows)
            in_current_set[current_set] = True
            overlaps = np.add.reduceat(
                in_current_set[candidate_sets.values],
                candidate_sets.bounds[:-1],
                dtype=np.int64,
            )
            in_current_set[current_set] = False
            matched_rows = candidate_rows[
                minhash.is_similar(overlaps, len(current_set), candidate_sets.lengths)
            ]
            components[np.isin(components, components[matched_rows])] = components[row]
    return pa.table({"one": initial_components, "other": components}).filter(
        initial_components != components
    )
