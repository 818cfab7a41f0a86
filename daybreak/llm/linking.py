"""Cluster similar texts from MinHash buckets without materializing a row per candidate pair.

Identical texts are first deduplicated into one node. Candidates are then verified in tiles: bounded-size groups of
nodes in which a task compares the exact shingle sets of all candidates that are not yet connected.

1. Nodes are partitioned into blocks by the smallest node id they share a bucket with. A tile is a block plus the
   leaders of its buckets. This connects nearly all of a near-duplicate cluster, however large, in linear work.
2. A bucket that still spans several components and blocks may contain undiscovered edges. Its nodes are tiled again so
   that every pair shares a tile, unless both are in the same large component. No candidate is ever dropped. Only this
   step is quadratic, in the number of candidates outside their bucket's main component, and it is distributed over
   many tasks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import make_struct
from daybreak.llm.batches import counts_to_offsets
from daybreak.llm.columns import text_digest, text_or_empty
from daybreak.llm.minhash import Banding
from daybreak.operators.components import connected_components
from daybreak.operators.partitioning import (
    salt_bitmask,
    skewed_join,
    repartition_for_compute,
    with_group_aggregates,
)
from daybreak.sources.storage import TempTableStore, materialize, cleanup_shuffle_files

BLOCK_BYTES = 1 << 20
# Per-node overhead added to the text size, which bounds the number of short texts in a block.
NODE_BYTES = 512
# Maximum number of bucket leaders that a node adds to its first tile. This only affects performance.
GUESTS = 4


def similarity_classes(
    docs: DataFrame, banding: Banding, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster the texts in `docs` (`doc_id`, `text`) whose shingle sets meet the banding's Jaccard threshold.

    Returns one row per distinct text with its `digest`, `n_shingles`, and the minimum and maximum id in its cluster,
    `first_doc` and `last_doc`. The result can be joined back with `salted_aggregate_join`, salted by `doc_id`.
    """
    spark = docs.sparkSession
    docs = docs.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    )
    with TempTableStore(spark, "linking") as temp_store:
        nodes = temp_store.keep(_build_nodes(docs, banding))
        cleanup_shuffle_files(spark)
        buckets = temp_store.keep(banding.buckets(nodes))
        cleanup_shuffle_files(spark)
        candidates = temp_store.keep(_find_candidate_nodes(nodes, buckets, block_bytes))
        candidate_texts = (
            docs.drop("doc_id")
            .dropDuplicates(["digest"])
            .join(candidates.select("digest", "node"), "digest")
        )
        texts = temp_store.keep(
            banding.with_signatures(candidate_texts).select("node", "keys", "text")
        )
        cleanup_shuffle_files(spark)

        tile_nodes = candidates.select(
            F.col("block").alias("tile"), F.explode("party").alias("node")
        ).distinct()
        edges = temp_store.keep(
            _verify_candidates(
                tile_nodes.withColumn("component", F.col("node")), texts, banding
            )
        )
        clustered = temp_store.keep(
            _merge_components(candidates.withColumn("component", F.col("node")), edges)
        )
        unresolved = temp_store.keep(_find_unresolved_buckets(buckets, clustered))
        if not unresolved.isEmpty():
            tile_nodes = temp_store.keep(
                _assign_remaining_tiles(
                    unresolved, temp_store.keep(_assign_cells(unresolved, block_bytes))
                )
            )
            clustered = _merge_components(
                clustered,
                temp_store.keep(_verify_candidates(tile_nodes, texts, banding)),
            )
        return materialize(
            _summarize_components(nodes, clustered), "similarity-classes"
        )


def _build_nodes(docs: DataFrame, banding: Banding) -> DataFrame:
    """Deduplicate texts and assign node ids. Signatures are computed first to avoid shuffling the texts."""
    signatures = banding.with_signatures(
        docs.withColumn("weight", F.octet_length("text") + NODE_BYTES)
    )
    deduplicated = signatures.groupBy("digest", "weight", "n_shingles", "keys").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        salt_bitmask("doc_id"),
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_nodes(
    nodes: DataFrame, buckets: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the nodes that share a bucket, each with its `block` and the nodes it adds to that tile (`party`)."""
    leaders = F.slice(F.sort_array(F.collect_set("leader")), 1, GUESTS)
    node_leaders = buckets.groupBy("node").agg(
        leaders[0].alias("home"), F.concat(leaders, F.array("node")).alias("party")
    )
    candidates = node_leaders.join(
        nodes.select("node", "digest", "weight", "first_doc", "last_doc"), "node"
    )
    return _split_into_blocks(candidates, "home", "block", block_bytes)


def _split_into_blocks(
    nodes: DataFrame, group: str, name: str, block_bytes: int
) -> DataFrame:
    """Add a column `name` that hash-partitions each group into blocks of at most roughly `block_bytes`."""
    with_block_counts = with_group_aggregates(
        nodes, [group], "node", F.ceil(F.sum("weight") / block_bytes).alias("shares")
    )
    return with_block_counts.withColumn(
        name, F.xxhash64(group, F.pmod(F.xxhash64("node"), "shares"))
    ).drop("shares")


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same `component` to nodes whose components are connected by `edges`."""
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "component"
    )
    with_roots = skewed_join(nodes, roots, ["component"], "node", "left")
    return with_roots.withColumn("component", F.coalesce("root", "component")).drop(
        "root"
    )


def _find_unresolved_buckets(buckets: DataFrame, clustered: DataFrame) -> DataFrame:
    """Return the members and minimum component (`least`) of buckets that span multiple components and blocks."""
    members = buckets.drop("leader").join(
        clustered.select("node", "weight", "block", "component"), "node"
    )
    is_unresolved = (
        (F.min("component") < F.max("component")) & (F.min("block") < F.max("block"))
    ).alias("spans")
    min_component = F.min("component").alias("least")
    return with_group_aggregates(
        members, ["bucket"], "node", is_unresolved, min_component, having="spans"
    ).drop("spans", "block")


def _assign_cells(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node to a size-bounded `cell`.

    A large component gets dedicated cells and its id as `family`. Nodes of small components are pooled by the minimum
    component in their buckets.
    """
    nodes = members.groupBy("node", "weight", "component").agg(
        F.min("least").alias("neighbour")
    )
    flagged = with_group_aggregates(
        nodes, ["component"], "node", (F.sum("weight") > block_bytes).alias("large")
    )
    large_component = F.when(F.col("large"), F.col("component"))
    pooled = flagged.withColumns(
        {
            "family": large_component,
            "pool": F.xxhash64("large", F.coalesce(large_component, "neighbour")),
        }
    )
    return _split_into_blocks(pooled, "pool", "cell", block_bytes).select(
        "node", "component", "family", "cell"
    )


def _assign_remaining_tiles(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Create one tile per pair of cells that share at least one bucket and are not in the same large component."""
    bucket_cells = (
        members.select("bucket", "node")
        .join(cells, "node")
        .select("bucket", "cell", "family")
        .distinct()
    )
    family_stats = bucket_cells.groupBy("bucket", "family").agg(
        F.count("family").alias("n"), F.bit_xor("cell").alias("cells")
    )
    layouts = family_stats.groupBy("bucket").agg(
        F.bit_xor("cells").alias("layout"),
        F.max(F.struct("n", "family"))["family"].alias("main"),
    )
    # A cluster's buckets mostly contain the same set of cells (`layout`), so deduplicate those before the self-join.
    layout_cells = bucket_cells.join(layouts, "bucket").drop("bucket").distinct()
    partner_cells = layout_cells.select(
        "layout", F.col("cell").alias("partner"), F.col("family").alias("kin")
    )
    non_main_cells = layout_cells.filter("(family = main) IS NOT TRUE")
    cell_pairs = non_main_cells.join(partner_cells, "layout").filter(
        "(family = kin) IS NOT TRUE"
    )
    tile_id = F.xxhash64(F.least("cell", "partner"), F.greatest("cell", "partner"))
    tile_cells = cell_pairs.select(
        tile_id.alias("tile"), F.explode(F.array("cell", "partner")).alias("cell")
    ).distinct()
    return skewed_join(tile_cells, cells, ["cell"], "tile").select(
        "tile", "node", "component"
    )


def _verify_candidates(
    tile_nodes: DataFrame, texts: DataFrame, banding: Banding
) -> DataFrame:
    """Return the edges (`one`, `other`) between components found by exact Jaccard comparison within each tile."""
    width = banding.width
    min_matching_bands = banding.agreement
    threshold = Fraction(str(banding.threshold))
    result_type = pa.list_(pa.struct([("one", pa.int64()), ("other", pa.int64())]))

    def find_edges(tiles: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_tile_links(tile.values, width, min_matching_bands, threshold)
                for tile in tiles
            ],
            result_type,
        )

    tile_texts = repartition_for_compute(
        skewed_join(tile_nodes, texts, ["node"], "tile"), "tile"
    )
    tiles = tile_texts.groupBy("tile").agg(
        F.collect_list(F.struct("component", "keys", "text")).alias("members")
    )
    return tiles.select(
        F.inline(
            F.arrow_udf(find_edges, "array<struct<one: long, other: long>>")("members")
        )
    )


def _find_tile_links(
    members: pa.StructArray, width: int, min_matching_bands: int, threshold: Fraction
) -> list[tuple[int, int]]:
    initial_components = members.field("component").to_numpy()
    components = initial_components.copy()
    band_keys = members.field("keys").flatten().to_numpy().reshape(len(members), -1)
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    shingle_sets = [
        _shingle_set(text, width, shingle_ids)
        for text in members.field("text").cast(pa.binary()).to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_mask = np.zeros(len(shingle_ids), np.int32)
    for i, current_shingles in enumerate(shingle_sets[:-1]):
        candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        candidates = candidates[
            (band_keys[candidates] == band_keys[i]).sum(axis=1) >= min_matching_bands
        ]
        if not candidates.size:
            continue
        shingle_mask[current_shingles] = 1
        n_shared = np.add.reduceat(
            shingle_mask[np.concatenate([shingle_sets[j] for j in candidates])],
            counts_to_offsets(sizes[candidates])[:-1],
        )
        shingle_mask[current_shingles] = 0
        is_similar = (
            n_shared * threshold.denominator
            >= (sizes[i] + sizes[candidates] - n_shared) * threshold.numerator
        )
        if is_similar.any():
            to_merge = components[np.append(candidates[is_similar], i)]
            components[np.isin(components, to_merge)] = to_merge.min()
    return list(
        {
            (old, new)
            for old, new in zip(
                initial_components.tolist(), components.tolist(), strict=True
            )
            if old != new
        }
    )


def _shingle_set(
    text: bytes, width: int, shingle_ids: dict[tuple[bytes, ...], int]
) -> np.ndarray:
    """Return the ids of a text's distinct shingles, dictionary-encoded rather than hashed to avoid collisions."""
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(width, len(words)))), strict=False)
    return np.fromiter(
        {shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles},
        np.intp,
    )


def _summarize_components(nodes: DataFrame, clustered: DataFrame) -> DataFrame:
    doc_id_range = make_struct(first=F.min("first_doc"), last=F.max("last_doc")).alias(
        "ends"
    )
    members = clustered.select("node", "component", "first_doc", "last_doc")
    component_ranges = with_group_aggregates(
        members, ["component"], "node", doc_id_range
    ).select("node", "ends")
    return nodes.join(component_ranges, "node", "left").select(
        "digest",
        "n_shingles",
        F.coalesce("ends.first", "first_doc").alias("first_doc"),
        F.coalesce("ends.last", "last_doc").alias("last_doc"),
        "_salts",
    )
