"""An exact Jaccard self-join on word shingles, returning connected components of near duplicates.

1. Identical shingle sets are deduplicated, so any number of exact duplicates costs as much as one.
2. Prefix and size filtering assign sets to tiles. A tile holds the sets from two adjacent size
   bands that share a given shingle in their prefix (their rarest quarter). Every matching pair
   shares a tile, and most sets are in none.
3. Popcounts of bitmap signatures give an upper bound on each overlap in a tile (Sandes et al.,
   Bitmap filter, 2020). Only pairs that could reach the threshold are verified by intersection.
4. Members are first compared only with their tile's pivot, which connects a cluster of near
   duplicates in linear time. Pairs still in different components are then compared in blocks.
5. Tiles with too many remaining pairs are first split by the next shingles their members share.

The filters have no false negatives; only collisions of 64-bit shingle hashes can change a result.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import Batches, chunks, map_texts
from airledger.llm.columns import pack_row_struct, text_or_empty
from airledger.llm.crowded_tiles import split_crowded
from airledger.llm.shingles import (
    RarityOrder,
    SimilarityConfig,
    bitmap,
    fold_bitmaps,
    intersection_size,
    count_shared_shingles,
    build_shingle_sets,
)
from airledger.operators.components import connected_components
from airledger.operators.lookup import Lookup
from airledger.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    temporary_tables,
)

# Maximum number of frequent shingles sent to every task (16 bytes each) so they can be sorted last.
COMMON_SHINGLES = 1_000_000
# Approximate number of sets from each side of a tile that are compared in one task.
BLOCK_SETS = 256

_COUNT_CHUNK_BYTES = 4 * 2**20
_PAIR_SCHEMA = "a bigint, b bigint"


def _text_version_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("version")


def _meets_threshold(
    overlap: Column, size_a: Column, size_b: Column, similarity: SimilarityConfig
) -> Column:
    """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
    overlap = overlap.cast("bigint")
    return 100 * overlap >= similarity.percent * (
        size_a.cast("bigint") + size_b - overlap
    )


def _compute_signatures(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield each document's set size, fingerprint and bitmap.

    The first row of each chunk also carries the chunk's shared shingle counts in `repeats`.
    """
    for chunk in chunks(batches, _COUNT_CHUNK_BYTES):
        sets = build_shingle_sets(chunk["text"], similarity.words)
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        shingles, counts = count_shared_shingles(
            list(dict(zip(fingerprints, sets)).values())
        )
        repeats = pa.StructArray.from_arrays(
            [shingles.view(np.int64), counts], ["shingle", "n"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "size": pa.array(map(len, sets), pa.int64()),
                "fingerprint": fingerprints,
                "bitmap": list(map(bitmap, sets)),
                "repeats": pa.ListArray.from_arrays(
                    [0, *[len(repeats)] * len(sets)], repeats
                ),
            }
        )


def _find_frequent_shingles(signatures: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles most often repeated within chunks, and their counts.

    These only determine shingle order, which affects tile sizes but never the result.
    """
    frequencies = (
        signatures.select(F.inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    frequencies, metrics = materialize_with_metrics(frequencies)
    if metrics["rows"] > COMMON_SHINGLES:
        frequencies = frequencies.withColumn("level", F.floor(4 * F.log2("n")))
        running_total = F.sum("count").over(Window.orderBy(F.desc("level")))
        levels = (
            frequencies.groupBy("level")
            .count()
            .select("level", running_total.alias("above"))
        )
        levels = levels.filter(F.col("above") <= COMMON_SHINGLES)
        frequencies = frequencies.join(F.broadcast(levels), "level", "semi")
    table = frequencies.select("shingle", "n").toArrow()
    return table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()


def _emit_prefix_shingles(
    similarity: SimilarityConfig, common: tuple, batches: Batches
) -> Batches:
    """Yield one row per prefix shingle; `rest` is the length of the suffix starting at it."""
    order = RarityOrder(*common)
    for chunk in chunks(batches):
        sets = build_shingle_sets(chunk["text"], similarity.words)
        lengths = np.array(
            [similarity.prefix_length(len(shingles)) for shingles in sets]
        )
        shingles, is_common = map(np.concatenate, zip(*map(order.first, sets, lengths)))
        sizes = np.repeat(np.fromiter(map(len, sets), np.int32), lengths)
        positions = np.arange(len(sizes)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        yield pa.record_batch(
            {
                "shingle": shingles.view(np.int64),
                "node": np.repeat(chunk["node"].to_numpy(), lengths),
                "size": sizes,
                "rest": (sizes - positions).astype(np.int32),
                "is_common": is_common,
            }
        )


def _build_tile_members(
    texts: DataFrame, similarity: SimilarityConfig, common: tuple
) -> DataFrame:
    """Return tile membership rows: `tile`, `node`, `size`, `rest`, `is_anchor` and `pivot`.

    An anchor can be the smaller set of a pair whose first shared shingle is the tile's. The pivot
    is the anchor with the fewest rarer shingles: the least edited in a cluster of near duplicates.
    """
    schema = "shingle bigint, node bigint, size int, rest int, is_common boolean"
    prefixes = texts.mapInArrow(
        partial(_emit_prefix_shingles, similarity, common), schema
    )
    # Frequent shingles are known to be shared and need no count, so salt them by node to avoid skew.
    window = Window.partitionBy("shingle", F.when(F.col("is_common"), F.col("node")))
    shared = prefixes.withColumn("n", F.count("*").over(window)).filter(
        "is_common OR n > 1"
    )

    # The size ratio of two matching sets is less than the ratio spanned by one band.
    band = F.floor(F.log("size") / (math.log(100 / similarity.percent) + 1e-6))
    can_be_anchor = _meets_threshold(
        F.col("rest"), F.col("size"), F.col("size"), similarity
    )
    entries = materialize(
        shared.select("shingle", "node", "size", "rest", band.alias("own_band"))
    )
    entries = entries.withColumn(
        "band", F.explode(F.array("own_band", F.col("own_band") - 1))
    )
    entries = entries.withColumn(
        "is_anchor", can_be_anchor & (F.col("band") == F.col("own_band"))
    )

    pivot_sort_key = F.struct(
        (F.col("size") - F.col("rest")).alias("place"), "node", "size", "rest"
    )
    tiles = entries.groupBy("shingle", "band").agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("node").cast("decimal(20)")).alias("membership"),
        F.sum("rest").alias("earliness"),
        F.min(F.when(F.col("is_anchor"), pivot_sort_key)).alias("pivot"),
    )
    # Deduplicate tiles with the same members: the earliest shingle's tile covers all their pairs.
    earliest = F.max(F.struct("earliness", "shingle", "pivot")).alias("first")
    tiles = tiles.filter("n > 1 AND pivot IS NOT NULL").groupBy(
        "band", "n", "membership"
    )
    tiles = Lookup.of(
        tiles.agg(earliest).select("band", "first.shingle", "first.pivot")
    )
    members = tiles.attach(entries, ["shingle", "band"], "inner").filter(
        "node != pivot.node"
    )
    tile = F.struct("shingle", "band").alias("tile")
    return materialize(
        members.select(tile, "node", "size", "rest", "is_anchor", "pivot")
    )


def _filter_cell_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield each cell's cross-component pairs whose overlap upper bound meets the threshold."""
    for batch in batches:
        sides = [batch[name].flatten() for name in ("lefts", "rights")]
        side_offsets = [np.asarray(batch[name].offsets) for name in ("lefts", "rights")]
        numeric_fields = [
            np.stack(
                [
                    side.field(name).to_numpy()
                    for name in ("node", "size", "rest", "label")
                ]
            )
            for side in sides
        ]
        bitmaps = [
            side.field("bitmap").to_numpy(zero_copy_only=False) for side in sides
        ]
        pairs = [np.empty((2, 0), np.int64)]
        for cell in range(len(batch)):
            left, right = (
                slice(*(offsets[cell : cell + 2] - offsets[0]))
                for offsets in side_offsets
            )
            node_a, size_a, suffix_len_a, label_a = numeric_fields[0][:, left, None]
            node_b, size_b, suffix_len_b, label_b = numeric_fields[1][:, right]
            min_overlap = similarity.needed_overlap(size_a, size_b)
            is_candidate = (label_a != label_b) & (
                np.minimum(suffix_len_a, suffix_len_b) >= min_overlap
            )
            if not is_candidate.any():
                continue
            width = min(map(len, (*bitmaps[0][left], *bitmaps[1][right])))
            bits_a = fold_bitmaps(bitmaps[0][left], width)
            bits_b = fold_bitmaps(bitmaps[1][right], width)
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                candidates = np.flatnonzero(is_candidate[row])
                distances = np.bitwise_count(bits_b[candidates] ^ bits_a[row]).sum(
                    axis=1, dtype=int
                )
                max_overlap = (size_a[row] + size_b[candidates] - distances) // 2
                candidate_nodes = node_b[
                    candidates[max_overlap >= min_overlap[row, candidates]]
                ]
                pairs.append(
                    np.sort(np.broadcast_arrays(candidate_nodes, node_a[row]), axis=0)
                )
            if len(pairs) > 4 * BLOCK_SETS:
                yield pa.record_batch(list(np.concatenate(pairs, axis=1)), ["a", "b"])
                del pairs[1:]
        yield pa.record_batch(list(np.concatenate(pairs, axis=1)), ["a", "b"])


def _find_candidate_pairs(
    entries: DataFrame, bitmaps: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct left-right pairs that share a `contest` key and pass the bitmap filter.

    Each side is hash-partitioned into blocks. Each left-right pair of blocks forms a cell, which
    can be processed independently.
    """
    is_left = F.col("is_left")
    block_counts = entries.groupBy("contest").agg(
        F.ceil(F.count_if(is_left) / BLOCK_SETS).alias("left_blocks"),
        F.ceil(F.count_if(~is_left) / BLOCK_SETS).alias("right_blocks"),
    )
    block_counts = Lookup.of(
        block_counts.filter("left_blocks > 0 AND right_blocks > 0")
    )
    entries = block_counts.attach(entries, "contest", "inner").join(
        bitmaps.hint("merge"), "node"
    )
    n_own_blocks = F.when(is_left, F.col("left_blocks")).otherwise(
        F.col("right_blocks")
    )
    own_block = F.pmod(F.xxhash64("node"), n_own_blocks)
    n_other_blocks = F.when(is_left, F.col("right_blocks")).otherwise(
        F.col("left_blocks")
    )
    entries = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    )
    cell = F.when(is_left, F.array(own_block, "other")).otherwise(
        F.array("other", own_block)
    )
    numeric_fields = [
        F.col(name).cast("bigint").alias(name)
        for name in ("node", "size", "rest", "label")
    ]
    entry = F.struct(*numeric_fields, "bitmap")
    cells = entries.groupBy("contest", cell).agg(
        F.collect_list(F.when(is_left, entry)).alias("lefts"),
        F.collect_list(F.when(~is_left, entry)).alias("rights"),
    )
    pairs = cells.select("lefts", "rights").mapInArrow(
        partial(_filter_cell_pairs, similarity), _PAIR_SCHEMA
    )
    return pairs.distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose exact overlap meets the threshold, re-shingling only the candidate texts."""

    def filter_by_overlap(batches: Batches) -> Batches:
        for batch in batches:
            is_match = []
            for sets in zip(batch["set_a"], batch["set_b"]):
                a, b = (np.frombuffer(scalar.as_buffer(), np.uint64) for scalar in sets)
                is_match.append(
                    intersection_size(a, b) >= similarity.needed_overlap(len(a), len(b))
                )
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    pairs, metrics = materialize_with_metrics(pairs)
    if not metrics["rows"]:
        return pairs
    candidate_nodes = Lookup.of(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    )
    sets = map_texts(
        candidate_nodes.attach(texts, "node", "semi"),
        lambda chunk: [
            [
                shingles.tobytes()
                for shingles in build_shingle_sets(chunk, similarity.words)
            ]
        ],
        "shingles binary",
        keep=["node"],
    )
    sets = materialize(sets).hint("merge")
    pairs_with_sets = pairs.join(sets.toDF("a", "set_a"), "a").join(
        sets.toDF("b", "set_b"), "b"
    )
    return materialize(pairs_with_sets.mapInArrow(filter_by_overlap, _PAIR_SCHEMA))


def _build_pivot_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build block entries for comparing each pivot with the members of all its tiles."""
    max_overlap = F.least("rest", "pivot.rest")
    members = members.filter(
        _meets_threshold(max_overlap, F.col("size"), F.col("pivot.size"), similarity)
    )
    pivot = F.struct("pivot.node", "pivot.size", F.lit(True).alias("is_left"))
    sides = F.array(pivot, F.struct("node", "size", F.lit(False).alias("is_left")))
    entries = members.select(
        F.col("pivot.node").alias("contest"), F.inline(sides)
    ).distinct()
    return materialize(
        entries.withColumns({"rest": F.col("size"), "label": F.col("node")})
    )


def _build_cross_group_blocks(members: DataFrame, components: Lookup) -> DataFrame:
    """Build block entries for the comparisons left after the pivot edges have formed `components`.

    In each tile, anchors outside the pivot's component are compared with every member, and anchors
    inside it only with the members outside it.
    """
    members = components.attach(members, "node").withColumn(
        "pivot", F.col("pivot.node")
    )
    members = components.attach(members, "pivot", node="pivot", label="pivot_label")
    label = F.coalesce("label", "node")
    is_anchor = F.col("is_anchor")
    in_pivot_component = label == F.coalesce("pivot_label", "pivot")

    def build_entry(
        condition: Column, for_pivot_component: Column, is_left: bool
    ) -> Column:
        blocking_key = F.struct(
            "tile", for_pivot_component.alias("for_insiders")
        ).alias("contest")
        return F.when(
            condition, F.struct(blocking_key, F.lit(is_left).alias("is_left"))
        )

    optional_entries = F.array(
        build_entry(is_anchor, for_pivot_component=in_pivot_component, is_left=True),
        build_entry(F.lit(True), for_pivot_component=F.lit(False), is_left=False),
        build_entry(
            ~in_pivot_component, for_pivot_component=F.lit(True), is_left=False
        ),
    )
    entries = F.inline(F.array_compact(optional_entries))
    return materialize(
        members.select("node", "size", "rest", label.alias("label"), entries)
    )


def _compute_rarity_levels(
    texts: DataFrame, similarity: SimilarityConfig, common: tuple, nodes: Lookup
) -> DataFrame:
    """Compute the rarity order `levels` for the shingle sets of the given nodes."""

    def compute_levels(batches: Batches) -> Batches:
        order = RarityOrder(*common)
        level_type = pa.struct({"level": pa.int64(), "place": pa.int32()})
        for chunk in chunks(batches):
            chunk_levels = map(
                order.levels, build_shingle_sets(chunk["text"], similarity.words)
            )
            yield chunk.select(["node"]).append_column(
                "levels", pa.array(chunk_levels, pa.list_(level_type))
            )

    schema = "node bigint, levels array<struct<level:bigint,place:int>>"
    levels = nodes.attach(texts, "node", "semi").mapInArrow(compute_levels, schema)
    return levels.filter("size(levels) > 1").dropDuplicates(["node"])


def _compute_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        _text_version_hash(),
        text_or_empty().alias("text"),
    )
    schema = (
        "doc_id bigint, version bigint, size bigint, fingerprint binary, bitmap binary, "
        "repeats array<struct<shingle:bigint,n:bigint>>"
    )
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, similarity), schema)
    )

    rows = signatures.select("doc_id", "version", "size", "fingerprint")
    rows = rows.filter("doc_id IS NOT NULL AND size > 0")
    unique_docs = rows.groupBy("doc_id").agg(
        F.min(F.struct("version", "fingerprint")).alias("chosen")
    )
    unique_docs = materialize(unique_docs.select("doc_id", "chosen.*"))
    canonical_ids = unique_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    )
    duplicates = Lookup.of(canonical_ids.filter("n > 1").drop("n")).attach(
        unique_docs, "fingerprint", "inner"
    )
    duplicates = materialize(
        duplicates.filter("doc_id != node").select("doc_id", "version", "node")
    )
    other_versions = rows.select("doc_id", "version").join(
        unique_docs, ["doc_id", "version"], "anti"
    )
    excluded = Lookup.of(duplicates.select("doc_id", "version").union(other_versions))

    def select_canonical(df: DataFrame, column: str) -> DataFrame:
        canonical_rows = excluded.attach(
            df.filter("doc_id IS NOT NULL"), ["doc_id", "version"], "anti"
        )
        return canonical_rows.select(F.col("doc_id").alias("node"), column)

    texts = select_canonical(texts, "text")
    bitmaps = select_canonical(signatures.filter("size > 0"), "bitmap")
    common = _find_frequent_shingles(signatures)
    members = _build_tile_members(texts, similarity, common)
    entries = _build_pivot_blocks(members, similarity)
    edges = _verify_pairs(
        _find_candidate_pairs(entries, bitmaps, similarity), texts, similarity
    )
    entries = _build_cross_group_blocks(members, Lookup.of(connected_components(edges)))
    entries = split_crowded(
        entries, partial(_compute_rarity_levels, texts, similarity, common), similarity
    )
    edges = edges.union(
        _verify_pairs(
            _find_candidate_pairs(entries, bitmaps, similarity), texts, similarity
        )
    )

    labels = materialize(
        connected_components(edges.union(duplicates.select("doc_id", "node")))
    )
    component_ids = Lookup.of(
        labels.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    components = component_ids.attach(
        labels.withColumnRenamed("node", "doc_id"), "label", "inner"
    )
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_near_duplicate_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    A null or wordless text has no shingles and matches nothing. A row with a null `doc_id` has no
    component. Rows that share an id are all returned with the same component: that of the text with
    the smallest hash among those with words. Texts are never truncated. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < similarity.percent <= 100:
        raise ValueError("the similarity must be a percentage above 0")
    folder = scratch_folder(documents.sparkSession, "components")
    with temporary_tables():
        return materialize(_compute_components(documents, similarity), folder)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Rows that share an id are deduplicated to one. Rows with a null id are all kept.
    """
    components = find_near_duplicate_components(documents, similarity).dropna(
        subset="doc_id"
    )
    decisions = components.groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("n"),
    )
    decisions = Lookup.of(decisions.filter("NOT stays OR n > 1").drop("n"))
    rows = documents.select("doc_id", pack_row_struct(documents, []))
    unique_rows = decisions.attach(rows, "doc_id", "anti").select("row")
    repeated_ids = decisions.table.filter("stays")
    if repeated_ids.isEmpty():
        return unique_rows.select("row.*")
    text = F.coalesce("row.text", F.lit(""))
    canonical_row = F.min_by(
        "row", F.struct(~text.rlike(r"\S"), F.xxhash64(text))
    ).alias("row")
    deduplicated = (
        rows.join(repeated_ids, "doc_id", "semi").groupBy("doc_id").agg(canonical_row)
    )
    return unique_rows.union(deduplicated.select("row")).select("row.*")
