"""Near-duplicate detection using MinHash LSH, with candidates filtered by odd sketches.

1. Identical shingle sets are deduplicated, so any number of exact duplicates costs as much as one.
2. Sets whose signatures agree in a band share a bucket. This step shuffles only keys and ids.
3. Each member is compared with its bucket's hub, which connects a cluster of near duplicates in
   linear time. Members still in different components are then compared in independent blocks.
4. A comparison XORs two odd sketches. Full sets are loaded only for members that pass this filter
   in some pair, and are used to verify each edge, so there are no false positives.
   `SketchConfig.miss_chance` bounds the false negative probability.

Candidate pairs are never shuffled. A task returns only the members that passed the filter, or just
enough edges to connect them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    Batches,
    map_texts,
    find_run_starts,
    limit_arrow_batch_size,
)
from airledger.llm.columns import text_or_empty
from airledger.llm.shingles import SimilarityConfig, build_shingle_sets
from airledger.llm.sketches import SketchConfig, pairwise_hamming_distances
from airledger.llm.vectors import as_lists
from airledger.operators.components import connected_components
from airledger.operators.lookup import Lookup
from airledger.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    temporary_tables,
)

# Approximate limits on the number of members and shingles on each side of a cell.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 2**19

Cell = dict[str, np.ndarray]

_SKETCH_SCHEMA = "size bigint, fingerprint binary, sketch binary, buckets array<bigint>"


def _compute_sketches(
    similarity: SimilarityConfig, sketching: SketchConfig, texts: pa.Array
) -> list:
    sets = build_shingle_sets(texts, similarity.words)
    sketches, buckets = [], []
    # MinHash signatures are larger than short texts, so process the chunk in slices to bound memory.
    for start in range(0, len(sets), BLOCK_MEMBERS):
        signatures = sketching.samples(sets[start : start + BLOCK_MEMBERS])
        sketches += [sketch.tobytes() for sketch in sketching.odd_sketches(signatures)]
        buckets.append(sketching.band_keys(signatures))
    fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return [
        list(map(len, sets)),
        fingerprints,
        sketches,
        as_lists(np.concatenate(buckets)),
    ]


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` rows for buckets with multiple members, deduplicated by member set."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    shared = (
        buckets.filter("n > 1")
        .groupBy("n", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return materialize(
        Lookup.of(shared.select("bucket")).attach(members, "bucket", "semi")
    )


def _with_hubs(members: DataFrame) -> DataFrame:
    """Add each bucket's `hub`, the member that is in the most buckets, and drop the hub's own row.

    In a cluster of near duplicates, the hub is the least edited document.
    """
    degrees = Lookup.of(members.groupBy("node").agg(F.count("*").alias("degree")))
    hub = F.max_by(
        "node", F.shiftleft("degree", 48) + F.shiftrightunsigned(F.xxhash64("node"), 16)
    )
    hubs = degrees.attach(members, "node").groupBy("bucket").agg(hub.alias("hub"))
    return Lookup.of(hubs).attach(members, "bucket").filter("node != hub")


def _block_entry(contest: str, node: str, label: Column, is_left: bool) -> Column:
    """Build a block entry. Left and right entries sharing a blocking key (`contest`) are compared."""
    values = F.col(contest), F.col("hub"), F.col(node), label, F.lit(is_left)
    names = "contest", "hub", "node", "label", "is_left"
    return F.struct(*(value.alias(name) for value, name in zip(values, names)))


def _build_hub_blocks(members: DataFrame) -> DataFrame:
    """Build block entries for comparing each hub with the members of all its buckets."""
    left, right = (
        _block_entry("hub", name, F.col(name), name == "hub")
        for name in ("hub", "node")
    )
    return members.select(F.inline(F.array(left, right))).distinct()


def _build_cross_group_blocks(members: DataFrame, components: Lookup) -> DataFrame:
    """Build block entries for comparing nodes outside the hub's component with all bucket members."""
    members = components.attach(members, "node")
    members = components.attach(members, "hub", node="hub", label="hub_label")
    label = F.coalesce("label", "node")
    left, right = (
        _block_entry("bucket", "node", label, is_left) for is_left in (True, False)
    )
    outside_hub_component = label != F.coalesce("hub_label", "hub")
    entries = F.when(outside_hub_component, F.array(left, right)).otherwise(
        F.array(right)
    )
    return members.select(F.inline(entries))


def _partition_into_cells(
    entries: DataFrame, node_attributes: DataFrame, weight: Column
) -> DataFrame:
    """Join entries with `node_attributes`, then repartition and sort them by cell.

    Each side of a blocking key is split into blocks with a total `weight` of about 1. A cell holds
    one left and one right block, so a skewed key cannot overload a single task.
    """
    is_left = F.col("is_left")
    block_counts = F.array(
        *(F.ceil(F.sum(weight * side.cast("int"))) for side in (is_left, ~is_left))
    )
    grids = (
        entries.groupBy("contest")
        .agg(block_counts.alias("blocks"))
        .filter("array_min(blocks) > 0")
    )
    entries = (
        Lookup.of(grids)
        .attach(entries, "contest", "inner")
        .join(node_attributes.hint("merge"), "node")
    )

    def assign_blocks(side: int, is_own_side: Column) -> Column:
        own_block = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")[side]))
        all_blocks = F.sequence(F.lit(0), F.col("blocks")[side] - 1)
        return F.explode(F.when(is_own_side, own_block).otherwise(all_blocks))

    entries = entries.withColumn("down", assign_blocks(0, is_left)).withColumn(
        "across", assign_blocks(1, ~is_left)
    )
    cell = F.xxhash64("contest", "down", "across").alias("cell")
    entries = entries.select(cell, "hub", "label", "is_left", *node_attributes.columns)
    return entries.repartition("cell").sortWithinPartitions("cell")


def _iter_cells(batches: Batches) -> Iterator[Cell]:
    """Yield each cell's entries as column arrays, buffering cells that span multiple batches."""
    pending = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        columns |= {
            name: np.concatenate([values, columns[name]])
            for name, values in pending.items()
        }
        starts = find_run_starts(columns["cell"])
        for start, stop in pairwise(starts):
            yield {name: values[start:stop] for name, values in columns.items()}
        pending = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending:
        yield pending


def _compare_sketches(
    cell: Cell, most_differing: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a cell's left indices, right indices and a mask of candidate pairs.

    Candidates are in different components and have a Hamming distance of at most `most_differing`.
    """
    left_idx = np.flatnonzero(cell["is_left"])
    right_idx = np.flatnonzero(~cell["is_left"])
    sketches = np.frombuffer(b"".join(cell["sketch"]), np.uint64).reshape(
        len(cell["node"]), -1
    )
    is_close = (
        pairwise_hamming_distances(sketches[left_idx], sketches[right_idx])
        <= most_differing
    )
    return (
        left_idx,
        right_idx,
        is_close & (cell["label"][left_idx, None] != cell["label"][right_idx]),
    )


def _filter_by_sketch(
    most_differing: int, names: list[str], batches: Batches
) -> Batches:
    """Yield the `names` columns of the entries that pass the sketch filter in at least one pair."""

    def concat_to_batch(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(values) for values in zip(*parts)], names
        )

    buffer = []
    for cell in _iter_cells(batches):
        left_idx, right_idx, is_candidate = _compare_sketches(cell, most_differing)
        candidates = np.concatenate(
            [left_idx[is_candidate.any(axis=1)], right_idx[is_candidate.any(axis=0)]]
        )
        buffer.append([cell[name][candidates] for name in names])
        if len(buffer) == BLOCK_MEMBERS:
            yield concat_to_batch(buffer)
            buffer = []
    if buffer:
        yield concat_to_batch(buffer)


def _meets_threshold(
    shingles: np.ndarray, candidate_sets: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return whether each serialized set meets the Jaccard threshold with the sorted `shingles`."""
    sizes = np.fromiter(map(len, candidate_sets), np.int64) // shingles.itemsize
    probes = np.frombuffer(b"".join(candidate_sets), np.uint64)
    is_shared = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    overlaps = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return overlaps >= similarity.needed_overlap(len(shingles), sizes)


def _verify_candidates(
    most_differing: int, similarity: SimilarityConfig, batches: Batches
) -> Batches:
    """Verify candidates on full shingle sets, yielding one edge per component merge in each cell."""
    for cell in _iter_cells(batches):
        left_idx, right_idx, is_candidate = _compare_sketches(cell, most_differing)
        nodes, labels, edges = cell["node"], cell["label"].copy(), []
        for left, candidates in zip(left_idx, is_candidate):
            candidates = right_idx[candidates & (labels[right_idx] != labels[left])]
            if not len(candidates):
                continue
            shingles = np.frombuffer(cell["shingles"][left], np.uint64)
            matches = candidates[
                _meets_threshold(shingles, cell["shingles"][candidates], similarity)
            ]
            matched_labels, first_idx = np.unique(labels[matches], return_index=True)
            labels[np.isin(labels, matched_labels)] = labels[left]
            edges += [(nodes[left], node) for node in nodes[matches[first_idx]]]
        if edges:
            yield pa.record_batch(list(np.array(edges).T), ["a", "b"])


def _find_edges(
    entries: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    most_differing: int,
) -> DataFrame:
    """Return edges `a`, `b` connecting components with a left-right match under one blocking key.

    Entries that pass the sketch filter are regrouped by hub for verification. This shuffles each
    cluster member's shingle set once, rather than once for every bucket that the cluster shares.
    """
    sketches = nodes.select("node", "version", "size", "sketch")
    cells = _partition_into_cells(
        materialize(entries), sketches, F.lit(1 / BLOCK_MEMBERS)
    )
    schema = cells.select("hub", "node", "version", "size", "label", "is_left").schema
    candidates = cells.mapInArrow(
        partial(_filter_by_sketch, most_differing, schema.names), schema
    ).distinct()
    candidates, metrics = materialize_with_metrics(candidates)
    if not metrics["rows"]:
        return candidates.select("hub", "node").toDF("a", "b")

    candidate_keys = Lookup.of(candidates.select("node", "version").distinct())
    sets = map_texts(
        candidate_keys.attach(texts, ["node", "version"], "semi"),
        lambda chunk: [
            [
                shingles.tobytes()
                for shingles in build_shingle_sets(chunk, similarity.words)
            ]
        ],
        "shingles binary",
        keep=["node"],
    )
    node_attributes = candidate_keys.attach(
        sketches, ["node", "version"], "semi"
    ).select("node", "sketch")
    node_attributes = node_attributes.join(
        sets.dropDuplicates(["node"]).hint("merge"), "node"
    )
    weight = F.greatest(
        F.lit(1 / BLOCK_MEMBERS), F.least(F.col("size") / BLOCK_SHINGLES, F.lit(1))
    )
    cells = _partition_into_cells(
        candidates.withColumn("contest", F.col("hub")), node_attributes, weight
    )
    verify = partial(_verify_candidates, most_differing, similarity)
    return materialize(cells.mapInArrow(verify, "a bigint, b bigint"))


def _compute_groups(
    documents: DataFrame, similarity: SimilarityConfig, sketching: SketchConfig
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("node"),
        F.xxhash64(text_or_empty()).alias("version"),
        text_or_empty().alias("text"),
    )
    rows = map_texts(
        texts,
        partial(_compute_sketches, similarity, sketching),
        _SKETCH_SCHEMA,
        ["node", "version"],
    )
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))

    # Deduplicate to one row per id, then to the smallest id per distinct shingle set.
    valid_rows = rows.filter("node IS NOT NULL AND size > 0")
    ids = valid_rows.groupBy("node").agg(
        F.min(F.struct("version", "row", "fingerprint")).alias("own")
    )
    ids = materialize(ids.select("node", "own.row", "own.fingerprint"))
    canonical_ids = ids.groupBy("fingerprint").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    ids = Lookup.of(canonical_ids.filter("n > 1").drop("n")).attach(ids, "fingerprint")
    duplicate_edges = ids.filter("node != first").select("first", "node")
    canonical_rows = (
        ids.filter("first IS NULL OR node = first").select("row").hint("merge")
    )
    excluded = Lookup.of(valid_rows.select("row").join(canonical_rows, "row", "anti"))
    nodes = excluded.attach(valid_rows, "row", "anti")

    edge_args = (
        nodes,
        texts,
        similarity,
        sketching.most_differing(similarity.percent / 100),
    )
    members = _with_hubs(_find_shared_buckets(nodes))
    hub_edges = _find_edges(_build_hub_blocks(members), *edge_args)
    cross_edges = _find_edges(
        _build_cross_group_blocks(members, Lookup.of(connected_components(hub_edges))),
        *edge_args
    )

    labels = materialize(
        connected_components(hub_edges.union(cross_edges).union(duplicate_edges))
    )
    component_ids = Lookup.of(labels.groupBy("label").agg(F.min("node").alias("least")))
    component = F.coalesce("least", "node")
    return rows.join(component_ids.attach(labels, "label"), "node", "left").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def find_minhash_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sketching: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and `kept` is true if that is the
    row's own id. At a similarity threshold of 80 percent, the default sketch config misses an edge
    with probability below 1e-7; for lower thresholds, use more bands or fewer rows per band.

    Texts are never truncated. A null or wordless text has no shingles and matches nothing. A row
    with a null `doc_id` has no component and is kept. Rows that share an id are all returned with
    the component of the text with the smallest hash among those with words. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < similarity.percent <= 100:
        raise ValueError("the similarity must be a percentage above 0")
    folder = scratch_folder(documents.sparkSession, "groups")
    with temporary_tables(), limit_arrow_batch_size(documents.sparkSession):
        return materialize(_compute_groups(documents, similarity, sketching), folder)
