"""Near-duplicate detection with bottom-k MinHash sketches.

1. One exchange computes each retained hash's posting list length and assigns it a bucket (``home``) that is the same
   for every document containing the hash.
2. Prefix filtering: two sketches that pass the filter share so many hashes that one is among the rarest of both. A
   document is therefore sent only to the buckets of its rarest hashes, and to none if those are unique to it, so
   boilerplate causes no skew. Posting lists in one bucket are searched together, so a document is shuffled about once.
3. Within a bucket, candidate pairs are filtered and verified, and only a spanning forest of the edges is emitted.
4. A skewed bucket is split into tiles that share a few pivots, which connects a duplicate cluster of any size in linear
   time. If the bucket still has several components, as with templated pages, its members are re-bucketed by the rarest
   quarter of *all* their shingles, one of which every matching pair must share. Most then have no candidates.
5. Documents still outside their bucket's largest component are compared with all its tiles, so no edge is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.blocks import BlockStore, map_groups_balanced
from wattloom.llm.bottom_k import Similarity
from wattloom.llm.components import connected_components
from wattloom.llm.corpus import (
    KEY_TYPE,
    MAX_DOC_ID,
    filter_and_deduplicate,
    select_keyed_docs,
)
from wattloom.llm.exchange import count_hashes
from wattloom.llm.staging import phase, compute_partition_count, store
from wattloom.llm.tokens import WordTokens
from wattloom.operators.frames import aggregate
from wattloom.operators.joins import lookup_join

TILE_BYTES = 2 << 20

# Per-document overhead added to the text size, which also caps the number of documents in a tile.
_MEMBER_BYTES = 4096
_NUM_PIVOTS = 8
_MEMBER_SCHEMA = "node binary, homes array<long>, text string, weight long"


def find_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Cluster documents with similar word shingle sets. Every edge is verified against the full sets.

    Returns the key ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``keeper``
    (its minimum key) for every row. Words are split on ASCII whitespace, with A-Z lower-cased. Null or empty text has
    no shingles and no edges. Null ids sort last, so ``component_id`` is null only if the component has no other id.
    Duplicate rows get the same result. Long texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    with phase(spark, "near-copies") as write_result:
        with phase(spark, "sketched") as write_sketches:
            corpus = BlockStore.of(select_keyed_docs(docs))
            schema = f"doc {KEY_TYPE}, doc_id long, n_shingles long, {_MEMBER_SCHEMA}"
            scan = partial(_sketch_block, similarity, whole_sets=False)
            sketches = write_sketches(
                count_hashes(corpus, corpus.rows * similarity.k, scan, schema)
            )
        representatives = _select_representatives(
            sketches, _find_components(sketches, similarity, tile_bytes)
        )
        columns = ["doc", "doc_id", "n_shingles"]
        labeled = lookup_join(
            sketches.select(*columns, "node"),
            representatives,
            ["node"],
            "left",
            counted_in="copies",
        )
        labeled = labeled.withColumn("keeper", F.coalesce("keeper", "doc"))
        return write_result(
            labeled.selectExpr(
                *columns, f"nullif(keeper.id, {MAX_DOC_ID}) AS component_id", "keeper"
            )
        )


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_copies` component: the one with the smallest id."""
    return filter_and_deduplicate(
        docs,
        lambda rows: find_near_copies(rows, similarity).selectExpr(
            "doc", "doc = keeper AS kept"
        ),
    )


def _sketch_block(
    similarity: Similarity, _: int, rows: pa.Table, whole_sets: bool
) -> tuple:
    """Return a block's retained hashes, their candidate buckets, and a callback to bucket rows after counting."""
    shingles, bounds = similarity.sets(rows["text"])
    # Identical shingle sets map to one graph node, identified by a 128-bit digest.
    nodes = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, bounds[1:-1])
    ]
    sketch_sizes = (
        np.diff(bounds) if whole_sets else np.minimum(np.diff(bounds), similarity.k)
    )
    row_ids = np.repeat(np.arange(len(rows)), sketch_sizes)
    hashes = arrays.top_bits(
        arrays.mix64(shingles[arrays.concat_ranges(bounds[:-1], sketch_sizes)])
    )
    candidate_buckets = np.frombuffer(b"".join(nodes), "<u4")[::4].astype(np.int64)

    def assign_buckets(counts: np.ndarray, homes: np.ndarray) -> dict:
        min_overlap = (
            similarity.least_overlap(sketch_sizes)
            if whole_sets
            else similarity.needed(sketch_sizes)
        )
        prefix_lengths = np.minimum(sketch_sizes - min_overlap + 1, sketch_sizes)
        by_frequency = np.argsort(
            arrays.encode_row_keys([row_ids, counts]), kind="stable"
        )
        prefix_idx = by_frequency[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(sketch_sizes)[:-1], prefix_lengths
            )
        ]
        prefix_idx = prefix_idx[counts[prefix_idx] > 1]
        distinct_idx = prefix_idx[
            arrays.distinct(
                arrays.encode_row_keys([row_ids[prefix_idx], homes[prefix_idx]])
            )[0]
        ]
        offsets = np.searchsorted(row_ids[distinct_idx], np.arange(len(rows) + 1))
        return dict(zip(rows.column_names, rows.columns)) | {
            "weight": pc.add(pc.binary_length(rows["text"]), _MEMBER_BYTES),
            "n_shingles": np.diff(bounds),
            "node": nodes,
            "homes": pa.LargeListArray.from_arrays(offsets, homes[distinct_idx]),
            "text": rows["text"].take(
                pa.array(np.arange(len(rows)), mask=np.diff(offsets) == 0)
            ),
        }

    return hashes, candidate_buckets[row_ids], assign_buckets


def _find_components(
    sketches: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    nodes = (
        sketches.where("text IS NOT NULL")
        .select("node", "homes", "text", "weight")
        .dropDuplicates(["node"])
    )
    nodes = store(nodes, "members")
    members = nodes.selectExpr("* EXCEPT (homes)", "explode(homes) AS home")
    total_bytes = members.agg(F.sum("weight")).first()[0] or 0
    num_partitions = compute_partition_count(
        members.sparkSession, total_bytes, tile_bytes
    )
    tile_bytes = total_bytes // num_partitions + 1
    num_tiles = F.ceil(F.sum("weight") / tile_bytes).alias("tiles")
    skewed = store(
        members.groupBy("home")
        .agg(num_tiles, F.count("*").alias("crowd"))
        .where("tiles > 1"),
        "crowded",
    )

    is_pivot = f"pmod(hash(node), crowd) < {_NUM_PIVOTS} AND weight < {tile_bytes}"
    tile_ids = f"IF({is_pivot}, sequence(0, tiles - 1), array(pmod(xxhash64(node), coalesce(tiles, 1))))"
    tiled = _join_to_buckets(members, skewed, "left").selectExpr(
        "*", f"explode({tile_ids}) AS tile"
    )
    tiled = tiled.selectExpr("*", "tile AS low", "tile AS high", "node AS component")
    components = connected_components(
        _find_component_edges(tiled, num_partitions, similarity)
    )
    if skewed.isEmpty():
        return components

    labeled = _with_component(
        _join_to_buckets(members.select("node", "home"), skewed, "left_semi"),
        components,
    )
    labeled = store(labeled, "crowds")
    disconnected = aggregate(
        labeled, ["home"], divided="min(component) < max(component)", crowd="count(*)"
    ).where("divided")
    unresolved = (
        _join_to_buckets(labeled, store(disconnected, "divided"), "left_semi")
        .select("node", "component")
        .distinct()
    )
    pending = BlockStore.of(nodes.join(unresolved, "node").select("component", "text"))
    if not pending.rows:
        return components

    scan = partial(_sketch_block, similarity, whole_sets=True)
    rebucketed = store(
        count_hashes(
            pending,
            pending.size / WordTokens.typical_size,
            scan,
            f"component binary, {_MEMBER_SCHEMA}",
        ),
        "moved",
    )
    tile_pairs = _across_tiles(
        rebucketed.selectExpr("* EXCEPT (homes)", "explode(homes) AS home"), tile_bytes
    )
    new_edges = store(_find_component_edges(*tile_pairs, similarity), "bridges")
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _across_tiles(crowds: DataFrame, tile_bytes: int) -> tuple[DataFrame, int]:
    """Assign each bucket's rows to tile pairs, skipping pairs within its largest component.

    Returns the assigned rows and the partition count.
    """
    component_sizes = aggregate(
        crowds, ["home", "component"], weight="sum(weight)", crowd="count(*)"
    )
    tile_plans = component_sizes.groupBy("home").agg(
        F.expr("max((weight, component)).component AS largest"),
        F.expr(f"ceil(max(weight) / {tile_bytes}) AS inside"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {tile_bytes}) AS outside"),
        F.sum("weight").alias("total"),
        F.sum("crowd").alias("crowd"),
    )
    tile_plans = store(tile_plans.where("outside > 0"), "tiles")
    tiled = _join_to_buckets(crowds, tile_plans, "inner").selectExpr(
        "*",
        "IF(component = largest, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside)) AS tile",
        "explode(sequence(0, outside + IF(component = largest, 0, inside) - 1)) AS partner",
    )
    total_bytes = (
        tile_plans.agg(
            F.expr(
                f"sum(least(total, {tile_bytes}D) * outside * (outside + 2 * inside))"
            )
        ).first()[0]
        or 0
    )
    tiled = tiled.selectExpr(
        "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
    )
    return tiled, compute_partition_count(crowds.sparkSession, total_bytes, tile_bytes)


def _find_component_edges(
    tiled: DataFrame, num_partitions: int, similarity: Similarity
) -> DataFrame:
    """Find edges between components by comparing each bucket's tiles ``low`` and ``high`` (a self-join if equal)."""
    key = f"pmod(hash(home, high - low) + low, {num_partitions}) AS key"
    tile_pairs = tiled.selectExpr(
        key, "home", "low", "high", "tile", "component", "text"
    )
    return map_groups_balanced(
        tile_pairs, partial(_find_similar_pairs, similarity), "a binary, b binary"
    )


def _find_similar_pairs(similarity: Similarity, _: int, rows: pa.Table) -> dict:
    rows = rows.sort_by(
        [(name, "ascending") for name in ("home", "low", "high", "tile", "component")]
    )
    bucket, low, high, tile = (
        rows[name].to_numpy() for name in ("home", "low", "high", "tile")
    )
    labels = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    shingles, bounds = similarity.sets(rows["text"])
    edges = []
    for start, count in zip(*arrays.find_runs(bucket, low, high)):
        if count > 1:
            group = slice(start, start + count)
            offsets = bounds[start : start + count + 1]
            num_probes = np.count_nonzero(tile[group] == low[start])
            pairs = similarity.links(
                shingles[offsets[0] : offsets[-1]],
                offsets - offsets[0],
                labels[group],
                num_probes,
            )
            edges += [(start + i, start + j) for i, j in pairs]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return {"a": rows["component"].take(a), "b": rows["component"].take(b)}


def _select_representatives(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``copies`` and ``keeper`` for each node in a multi-row component. ``keeper`` is null for the empty set."""
    nodes = aggregate(
        sketches,
        ["node"],
        keeper="min(IF(n_shingles > 0, doc, NULL))",
        copies="count(*)",
    )
    nodes = store(_with_component(nodes, components), "classes")
    clusters = aggregate(
        nodes,
        ["component"],
        keeper="min(keeper)",
        nodes="count(*)",
        copies="sum(copies)",
    )
    clusters = store(clusters.where("copies > 1").drop("copies"), "groups")
    representatives = lookup_join(
        nodes.drop("keeper"), clusters, ["component"], "inner", counted_in="nodes"
    )
    return store(representatives.select("node", "copies", "keeper"), "keepers")


def _join_to_buckets(members: DataFrame, homes: DataFrame, how: str) -> DataFrame:
    """Join members to their buckets, using the row count in ``crowd`` to avoid sending a skewed bucket to one task."""
    return lookup_join(members, homes, ["home"], how, counted_in="crowd")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
