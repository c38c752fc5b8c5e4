"""Fuzzy matching of strings to known names by edit distance, without a cross join.

If a name is split into k + 1 segments, any string within k edits contains at least one segment
unchanged, shifted by at most k positions (Li et al., Pass-Join, VLDB 2012). Joining on segments
therefore finds every match, and the cost per string grows only with its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.lookup import Lookup


def _explode_range(low: int, high: int) -> Column:
    return F.explode(F.sequence(F.lit(low), F.lit(high)))


def _segment(shift: Column, num_segments: int) -> Column:
    """Extract segment `part` from `folded`, using the bounds for a name of `length` plus `shift`."""
    start = F.floor(F.col("length") * F.col("part") / num_segments)
    stop = F.floor(F.col("length") * (F.col("part") + 1) / num_segments)
    return F.when(
        start + shift >= 0, F.substr("folded", start + shift + 1, stop - start)
    )


def nearest_names(texts: DataFrame, names: DataFrame, max_distance: int) -> DataFrame:
    """Return the closest name (`suggestion`) and its edit `distance` for each `text`.

    Texts with no name within `max_distance` edits are omitted. Both inputs must have one column.
    Matching is case-insensitive, and ties go to the name that sorts first.
    """
    num_segments = max_distance + 1
    segment_index = (
        names.toDF("suggestion")
        .withColumn("folded", F.lower("suggestion"))
        .withColumns(
            {"length": F.length("folded"), "part": _explode_range(0, max_distance)}
        )
        .select(
            "suggestion",
            "length",
            "part",
            _segment(F.lit(0), num_segments).alias("segment"),
        )
    )
    probes = (
        texts.toDF("text")
        .withColumn("folded", F.lower("text"))
        .withColumn("growth", _explode_range(-max_distance, max_distance))
        .withColumn("length", F.length("folded") + F.col("growth"))
        .withColumn("part", _explode_range(0, max_distance))
        .withColumn("shift", _explode_range(-max_distance, max_distance))
        .select(
            "text",
            "length",
            "part",
            _segment(F.col("shift"), num_segments).alias("segment"),
        )
    )
    candidates = Lookup.of(segment_index).attach(
        probes, ["length", "part", "segment"], "inner"
    )
    distance = F.levenshtein(F.lower("text"), F.lower("suggestion"), max_distance)
    matches = candidates.withColumn("distance", distance).filter(F.col("distance") >= 0)
    best_matches = matches.groupBy("text").agg(
        F.min(F.struct("distance", "suggestion")).alias("best")
    )
    return best_matches.select("text", "best.suggestion", "best.distance")
