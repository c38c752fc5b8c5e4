"""Redact PII and the terms that disclose it according to corpus statistics.

Uses only built-in Spark functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.columns import pack_row_struct, text_or_empty
from airledger.llm.disclosure import (
    TERM_PATTERN,
    DisclosureConfig,
    find_disclosing_terms,
    extract_terms,
)
from airledger.llm.entities import ENTITY_KINDS, find_entities
from airledger.llm.spans import find_matches, in_order, replace_spans
from airledger.operators.lookup import Lookup
from airledger.scratch import materialize

REDACTION_PLACEHOLDER = "[REDACTED]"


def _find_safe_replacements(
    disclosing_terms: DataFrame, broader_terms: DataFrame | None
) -> DataFrame:
    """Map each disclosing `term` to its first safe broader term by sort order, or the placeholder."""
    if broader_terms is None:
        return disclosing_terms.select(
            "term", F.lit(REDACTION_PLACEHOLDER).alias("replacement")
        )
    disclosing_terms = materialize(disclosing_terms.select("term"))
    candidates = broader_terms.select(F.lower("term").alias("term"), "broader").dropna()
    candidate_terms = candidates.select(
        "broader", F.explode(extract_terms(F.col("broader"))).alias("term")
    )
    safe_candidates = candidates.join(
        candidate_terms.join(disclosing_terms, "term", "semi"), "broader", "anti"
    )
    selected = safe_candidates.groupBy("term").agg(F.min("broader").alias("broader"))
    replacement = F.coalesce("broader", F.lit(REDACTION_PLACEHOLDER)).alias(
        "replacement"
    )
    return disclosing_terms.join(selected, "term", "left").select("term", replacement)


def _with_replacements(df: DataFrame, replacements: Lookup) -> DataFrame:
    """Add a `replacements` map for the disclosing terms in each text, or null if there are none."""
    if not replacements.row_count:
        return df.withColumn("replacements", F.lit(None).cast("map<string,string>"))
    # Replacements apply corpus-wide, so hash collisions on the join key are harmless.
    keyed = df.withColumn("key", F.xxhash64("text"))
    terms = keyed.select(
        "key", F.explode(F.array_distinct(extract_terms(F.col("text")))).alias("term")
    )
    replacement_map = F.map_from_entries(F.collect_set(F.struct("term", "replacement")))
    matches_by_key = replacements.attach(terms, "term", "inner").groupBy("key")
    return Lookup.of(matches_by_key.agg(replacement_map.alias("replacements"))).attach(
        keyed, "key"
    )


def sanitize(
    documents: DataFrame,
    config: DisclosureConfig = DisclosureConfig(),
    broader_terms: DataFrame | None = None,
    find_more: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add the `spans` to redact from each text and the resulting `sanitized` text.

    Spans have `start`, `end`, `kind` and `replacement`, and are sorted by start. Entities are
    replaced with their kind, e.g. `[EMAIL]`. A disclosing term (kind `term`) is generalised using
    `broader_terms` (`term`, `broader`) if a safe replacement exists, and redacted otherwise. This
    applies to every text containing the term, even if the entity itself is absent. Matches from
    `find_more`, such as secrets, are replaced like entities in the same pass.

    Texts are scanned in full regardless of length. Null text has no spans and stays null. Duplicate
    rows are preserved but counted once. `doc_id` is unused, and empty input returns no rows.
    """
    replacements = Lookup.of(
        _find_safe_replacements(find_disclosing_terms(documents, config), broader_terms)
    )
    packed_df = documents.select(
        pack_row_struct(documents, ["spans", "sanitized"]),
        text_or_empty().alias("text"),
    )
    text = F.col("text")
    replacement_map = F.col("replacements")

    def build_span(match: Column, replacement: Column) -> Column:
        fields = [match[name].alias(name) for name in ("start", "end", "kind")]
        return F.struct(*fields, replacement.alias("replacement"))

    entity_matches = F.concat(
        find_entities(text), *([find_more(text)] if find_more else [])
    )
    entity_spans = F.transform(
        entity_matches,
        lambda m: build_span(m, F.concat(F.lit("["), F.upper(m["kind"]), F.lit("]"))),
    )
    term_spans = F.transform(
        find_matches(text, TERM_PATTERN, "term"),
        lambda m: build_span(m, F.try_element_at(replacement_map, F.lower(m["value"]))),
    )
    term_spans = F.when(
        replacement_map.isNotNull(),
        F.filter(term_spans, lambda s: s["replacement"].isNotNull()),
    )
    spans = in_order(
        F.flatten(F.array_compact(F.array(entity_spans, term_spans))),
        [*ENTITY_KINDS, "term"],
    )
    spans_df = _with_replacements(packed_df, replacements).select(
        "row", spans.alias("spans")
    )
    sanitized = replace_spans(F.col("row.text"), F.col("spans"))
    return spans_df.withColumn("sanitized", sanitized).select(
        "row.*", "spans", "sanitized"
    )
