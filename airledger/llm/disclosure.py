"""Find terms that disclose a protected entity, based on document co-occurrence.

A term t discloses an entity c when their pointwise mutual information, log p(c, t) / (p(c) p(t)),
exceeds a set fraction of the entity's information content, -log p(c) (Sánchez and Batet, C-sanitized:
a privacy model for document redaction and sanitization, 2016). Probabilities are estimated from
document frequencies after deduplication, since duplicate texts add no evidence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.columns import text_or_empty
from airledger.llm.entities import entity_name, find_entities
from airledger.llm.spans import let, replace_spans
from airledger.operators.lookup import Lookup
from airledger.scratch import materialize_with_metrics

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_SHINGLE_TERMS = 5


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses an entity.

    `share`: the maximum fraction of the entity's information content that a term may reveal.
    `min_support`: the minimum number of documents containing both, to rule out coincidence.

    Exact duplicates count once. Among texts that mention an entity with enough support, each
    five-term shingle is assigned to one owner. A text that owns less than `own_share` of its
    shingles is ignored as a near-duplicate, as is any passage of `passage_terms` or more consecutive
    terms whose shingles are owned by other texts.
    """

    share: float = 0.95
    min_support: int = 3
    own_share: float = 0.5
    passage_terms: int = 16


def extract_terms(text: Column) -> Column:
    """Tokenize a text into lowercase terms, in order of appearance."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def _extract_non_entity_terms(text: Column) -> Column:
    redactions = F.transform(
        find_entities(text), lambda x: x.withField("replacement", F.lit(" "))
    )
    return extract_terms(
        let(F.sort_array(redactions), lambda spans: replace_spans(text, spans))
    )


def _find_frequent_entity_mentions(texts: DataFrame, min_support: int) -> DataFrame:
    """Return (`key`, `entity`) pairs and document frequency for entities meeting `min_support`."""
    mentions = texts.select("key", F.explode("entities").alias("entity"))
    counts = mentions.groupBy("entity").agg(F.count("*").alias("n_entity"))
    frequent_entities = Lookup.of(counts.filter(F.col("n_entity") >= min_support))
    return frequent_entities.attach(mentions, "entity", "inner")


def _deduplicate_texts(texts: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Drop near-duplicates and keep each text's distinct `terms` outside duplicated passages."""
    n_shingles = F.greatest(F.size("terms") - _SHINGLE_TERMS + 1, F.lit(0))
    shingles = F.transform(
        F.slice("terms", 1, n_shingles),
        lambda _, i: F.xxhash64(F.slice("terms", i + 1, _SHINGLE_TERMS)),
    )
    by_shingle = texts.select("key", F.posexplode(shingles).alias("at", "run")).groupBy(
        "run"
    )
    owners = by_shingle.agg(
        F.min("key").alias("key"), F.min_by("at", "key").alias("at")
    )
    owned_positions = owners.groupBy("key").agg(
        F.sort_array(F.collect_list("at")).alias("owned")
    )
    texts = texts.join(owned_positions.hint("merge"), "key", "left")
    texts = texts.withColumn("owned", F.coalesce("owned", F.array().cast("array<int>")))
    texts = texts.filter(
        F.size("owned") >= config.own_share * F.size(F.array_distinct(shingles))
    )

    def find_duplicate_span(prev_pos: Column, next_pos: Column) -> Column:
        """Return the term span between two owned shingles, if it is long enough to be a passage."""
        start = prev_pos + 1
        end = next_pos + _SHINGLE_TERMS - 1
        is_passage = (next_pos > start) & (end - start >= config.passage_terms)
        return F.when(is_passage, F.struct(start.alias("start"), end.alias("end")))

    def get_terms_outside(passages: Column) -> Column:
        starts = F.array_prepend(passages["end"], 0)
        ends = F.array_append(passages["start"], F.size("terms"))
        segments = F.zip_with(
            starts,
            ends,
            lambda a, b: F.slice("terms", a + 1, F.greatest(b - a, F.lit(0))),
        )
        return F.array_distinct(F.flatten(segments))

    gaps = F.zip_with(
        F.array_prepend("owned", -1),
        F.array_append("owned", n_shingles),
        find_duplicate_span,
    )
    return texts.select(
        "key", "entities", let(F.array_compact(gaps), get_terms_outside).alias("terms")
    )


def find_disclosing_terms(
    documents: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each disclosing `term` with the maximum `bits` and `share` it reveals of any entity.

    A term and an entity co-occur if a document contains both, at any distance. Pairs that could not
    pass the threshold even with perfect co-occurrence are pruned, which excludes all common words.
    """
    text = F.col("text")
    min_support = config.min_support
    texts = documents.select(
        F.xxhash64(text_or_empty()).alias("key"), text_or_empty().alias("text")
    )
    entities = F.array_distinct(F.transform(find_entities(text), entity_name)).alias(
        "entities"
    )
    distinct_texts = texts.groupBy("key", entities).agg(F.count("*").alias("copies"))
    distinct_texts, distinct_metrics = materialize_with_metrics(distinct_texts)

    mention_keys = Lookup.of(
        _find_frequent_entity_mentions(distinct_texts, min_support)
        .select("key")
        .distinct()
    )
    mention_texts = mention_keys.attach(texts, "key", "semi").distinct()
    mention_texts = mention_texts.select(
        "key", entities, _extract_non_entity_terms(text).alias("terms")
    )
    mention_texts, mention_metrics = materialize_with_metrics(mention_texts)
    mention_texts, deduped_metrics = materialize_with_metrics(
        _deduplicate_texts(mention_texts, config)
    )
    n_texts = F.lit(
        float(
            distinct_metrics["rows"] - mention_metrics["rows"] + deduped_metrics["rows"]
        )
    )

    def compute_pmi(n_both: Column, n_entity: Column) -> Column:
        return F.log2(n_both / F.col("n_term") * n_texts / n_entity)

    def is_disclosing(n_both: Column, n_entity: Column) -> Column:
        return (n_both >= min_support) & (
            compute_pmi(n_both, n_entity) > config.share * F.log2(n_texts / n_entity)
        )

    # Weight each of n duplicates by 1/n to avoid the shuffle of deduplicating the other texts.
    others = mention_keys.attach(
        texts if mention_keys.row_count else texts.limit(0), "key", "anti"
    )
    others = Lookup.of(
        distinct_texts.filter("copies > 1").select("key", "copies")
    ).attach(others, "key")
    others = others.select(
        F.explode(F.array_distinct(_extract_non_entity_terms(text))).alias("term"),
        (1 / F.coalesce("copies", F.lit(1))).alias("weight"),
        F.lit(0).alias("witnessed"),
    )
    occurrences = others.union(
        mention_texts.select(F.explode("terms"), F.lit(1.0), F.lit(1))
    )
    term_counts = occurrences.groupBy("term").agg(
        F.rint(F.sum("weight")).alias("n_term"), F.sum("witnessed").alias("n_witnessed")
    )
    candidates = Lookup.of(
        term_counts.filter(is_disclosing(F.col("n_witnessed"), F.lit(min_support)))
    )

    n_entity = F.col("n_entity")
    n_both = F.col("n_both")
    terms = mention_texts.select("key", F.explode("terms").alias("term"))
    mentions = _find_frequent_entity_mentions(mention_texts, min_support).hint("merge")
    pairs = candidates.attach(terms, "term", "inner").join(mentions, "key")
    pairs = pairs.filter(is_disclosing(F.least(n_entity, "n_witnessed"), n_entity))
    pairs = pairs.groupBy("term", "n_term", "entity", n_entity).agg(
        F.count("*").alias("n_both")
    )
    pmi = compute_pmi(n_both, n_entity)
    disclosed_fraction = F.try_divide(pmi, F.log2(n_texts / n_entity))
    disclosures_by_term = pairs.filter(is_disclosing(n_both, n_entity)).groupBy("term")
    return disclosures_by_term.agg(
        F.max(pmi).alias("bits"), F.max(disclosed_fraction).alias("share")
    )
