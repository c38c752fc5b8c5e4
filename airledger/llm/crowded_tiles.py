"""Split the skewed blocks of a Jaccard join, where many sets share their rarest shingle.

Texts built from boilerplate passages concentrate in the tile of each passage. A passage's shingles
all have the same frequency, so they form one level of the frequency ordering. Two matching sets can
skip only a few shingles before the next level in which they share one. Each set therefore emits its
few candidate levels, and the block is partitioned by level without separating any matching pair.

An entry is one set's row in a block, and the `contest` column is the blocking key.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.shingles import SimilarityConfig
from airledger.llm.spans import let
from airledger.operators.lookup import Lookup
from airledger.scratch import materialize

# A block is skewed if it has more candidate pairs per entry than this.
MAX_PAIRS_PER_ENTRY = 8
# Up to this many pairs in total, filtering them is faster than splitting their blocks.
SPLIT_PAIR_THRESHOLD = 50_000

_MAX_SPLITS = 6
# Splitting doesn't help if entries average more candidate levels than this, as near-duplicates do.
_MAX_CHOICES = 3


def _estimate_workload(entries: DataFrame, *keys: str) -> DataFrame:
    pair_count = F.count_if("is_left").cast("double") * F.count_if(~F.col("is_left"))
    return entries.groupBy(*keys).agg(
        pair_count.alias("pairs"), F.count("*").alias("seats")
    )


def _next_levels(config: SimilarityConfig) -> Column:
    """Return the candidate levels after an entry's `place`, with their maximum possible overlap."""
    # A left entry is the smaller set in its pairs, so a larger fraction of it must overlap.
    percent = config.percent
    overlap_factor = F.when(F.col("is_left"), 100 + percent).otherwise(200)

    def filter_reachable(remaining_levels: Column) -> Column:
        def with_max_overlap(level: Column) -> Column:
            max_overlap = F.col("rest") - level["place"] + remaining_levels[0]["place"]
            return level.withField("rest", max_overlap)

        threshold = 2 * percent * F.col("size").cast("bigint")
        candidates = F.transform(remaining_levels, with_max_overlap)
        return F.filter(
            candidates, lambda x: x["rest"].cast("bigint") * overlap_factor >= threshold
        )

    return let(
        F.filter("levels", lambda level: level["place"] > F.col("place")),
        filter_reachable,
    )


def _split_blocks_once(
    entries: DataFrame, levels: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign entries to sub-blocks, recording the original blocking key as `parent`."""
    entries = entries.join(levels.hint("merge"), "node").withColumn(
        "next", _next_levels(config)
    )
    can_split = F.expr("bool_and(place < size)") & (
        F.avg(F.size("next")) <= _MAX_CHOICES
    )
    splittable = entries.groupBy("contest").agg(can_split.alias("can")).filter("can")
    sub_blocks = Lookup.of(splittable).attach(entries, "contest", "semi")
    sub_blocks = sub_blocks.select(
        F.col("contest").alias("parent"),
        "node",
        "size",
        "label",
        "is_left",
        F.inline("next"),
    )
    return materialize(
        sub_blocks.withColumn("contest", F.xxhash64("parent", "level")).drop("level")
    )


def split_crowded(
    entries: DataFrame,
    get_levels: Callable[[Lookup], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    """Split skewed blocks repeatedly, as long as doing so does not add candidate pairs.

    `get_levels` takes a lookup of `node` and returns each node's `levels`: every `level` with its
    start position (`place`) in the ordered set, followed by a sentinel level for the end of the set.
    """
    position = F.col("size") - F.col("rest")
    entries = entries.withColumns({"contest": F.xxhash64("contest"), "place": position})
    finished, levels = [], None
    for _ in range(_MAX_SPLITS):
        skewed = Lookup.of(
            _estimate_workload(entries, "contest").filter(
                f"pairs > {MAX_PAIRS_PER_ENTRY} * seats"
            )
        )
        if (
            not skewed.row_count
            or skewed.table.agg(F.sum("pairs")).first()[0] <= SPLIT_PAIR_THRESHOLD
        ):
            break
        skewed_entries = skewed.attach(entries, "contest", "semi")
        if levels is None:
            levels = materialize(
                get_levels(Lookup.of(skewed_entries.select("node").distinct()))
            )
        sub_blocks = _split_blocks_once(skewed_entries, levels, config)

        split_workload = _estimate_workload(sub_blocks, "parent", "contest").groupBy(
            F.col("parent").alias("contest")
        )
        split_workload = split_workload.agg(F.sum("pairs").alias("pairs_after"))
        to_split = skewed.attach(split_workload, "contest", "inner").filter(
            "pairs_after <= pairs"
        )
        to_split = Lookup.of(to_split.select("contest"))
        if not to_split.row_count:
            break
        finished.append(to_split.attach(entries, "contest", "anti"))
        entries = to_split.attach(sub_blocks, "parent", "semi", contest="parent").drop(
            "parent"
        )
    return (
        materialize(reduce(DataFrame.unionByName, finished, entries))
        if finished
        else entries
    )
