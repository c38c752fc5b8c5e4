"""Incrementally scan all file versions for secrets, checking each distinct blob once per rule.

The ledger is an append-only Parquet directory. Each row records a blob (the SHA-256 of its content),
the rule versions it was scanned with, and the match positions. Secret values are never stored. Rows
are self-contained, so the ledger stays consistent if a run is interrupted or retried.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import column
from airledger.llm.columns import (
    pack_row_struct,
    content_hash,
    columns_except,
    text_or_empty,
)
from airledger.llm.spans import MATCHES_TYPE, find_matches, in_order
from airledger.operators.lookup import Lookup
from airledger.scratch import materialize_with_metrics
from airledger.storage import literal

# Maximum size, in 64-bit words, of the Bloom filter of unscanned blobs broadcast to every executor.
# Sized for 16 million blobs per run; beyond that, the false positive rate rises.
BLOOM_FILTER_WORDS = 2**21

_BLOOM_BLOBS_PER_WORD = 3
_BLOOM_BITS_PER_BLOB = 5
_FINDINGS_TYPE = "array<struct<start:int,end:int,version:string>>"
_LEDGER_SCHEMA = f"blob binary, versions array<string>, findings {_FINDINGS_TYPE}"
_MAX_RULES = 63


@dataclass(frozen=True)
class Rule:
    """A Java regex detection rule whose capture `group` must have at least `min_length` characters.

    If `hints` are given, every match must contain one of them; blobs with none are skipped.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def matches(self, text: Column) -> Column:
        def meets_min_length(span: Column) -> Column:
            value = span["value"]
            captured = (
                F.regexp_extract(value, self.pattern, self.group)
                if self.group
                else value
            )
            return F.length(captured) >= self.min_length

        return F.filter(
            find_matches(text, self.pattern, self.version, self.hints), meets_min_length
        )


BASE_RULES = (
    Rule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hints=(":", "="),
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Credentials identifiable by their published formats.
FORMAT_RULES = (
    # Match through the END line or, for a truncated key, through the Base64 lines that follow.
    Rule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        "(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"|(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{16,}+)*+)",
        hints=("-----BEGIN ",),
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", hints=(".eyJ",)),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]{3,}+@", hints=("://",)),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return all rule matches in a non-null text as spans of kind `secret`."""
    matches = F.concat(*(rule.matches(text) for rule in rules))
    return F.transform(matches, lambda span: span.withField("kind", F.lit("secret")))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_LEDGER_SCHEMA).parquet(literal(folder))


def _is_rule_pending(number: int) -> Column:
    return F.col("due").bitwiseAND(1 << number) != 0


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each distinct `blob` that needs scanning, with a `due` bitmask of its pending rules."""
    rule_bits = [
        F.when(F.array_contains("versions", rule.version), 1 << index)
        .otherwise(0)
        .cast("bigint")
        for index, rule in enumerate(rules)
    ]
    all_rules_mask = F.lit(2 ** len(rules) - 1).cast("bigint")
    scan_status = blobs.select(
        "blob", all_rules_mask.alias("wanted"), F.lit(0).alias("done")
    ).union(ledger.select("blob", F.lit(0), sum(rule_bits, F.lit(0))))
    pending_mask = F.bit_or("wanted").bitwiseAND(F.bitwise_not(F.bit_or("done")))
    return scan_status.groupBy("blob").agg(pending_mask.alias("due")).filter("due != 0")


def _apply_bloom_filter(contents: DataFrame, blobs: Lookup) -> DataFrame:
    """Prefilter `contents` to rows in `blobs` without shuffling it; false positives may remain."""
    n_words = min(
        math.ceil(blobs.row_count / _BLOOM_BLOBS_PER_WORD), BLOOM_FILTER_WORDS
    )
    word_index = F.pmod(F.xxhash64("blob"), n_words)
    bits = [
        F.expr(f"shiftleft(1L, hash(blob, {n}) & 63)")
        for n in range(_BLOOM_BITS_PER_BLOB)
    ]
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), bits)
    bloom_filter = blobs.table.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    probed = contents.withColumn("word", word_index).join(
        F.broadcast(bloom_filter), "word"
    )
    return probed.filter(F.col("bits").bitwiseAND(mask) == mask).select(
        *contents.columns
    )


def _scan(contents: DataFrame, unseen: Lookup, rules: Sequence[Rule]) -> DataFrame:
    """Scan each distinct blob in `unseen` with its pending rules and return the new ledger rows."""
    if unseen.is_broadcast:
        pending = unseen.attach(contents, "blob", "inner").dropDuplicates(["blob"])
    else:
        pending = unseen.attach(contents.dropDuplicates(["blob"]), "blob", "inner")
    rule_versions = [
        F.when(_is_rule_pending(index), rule.version)
        for index, rule in enumerate(rules)
    ]
    matches = [
        F.when(_is_rule_pending(index), rule.matches(F.col("text"))).otherwise(
            F.array().cast(MATCHES_TYPE)
        )
        for index, rule in enumerate(rules)
    ]
    findings = F.transform(
        F.concat(*matches), lambda m: F.struct(m["start"], m["end"], m["kind"])
    )
    return pending.select(
        "blob",
        F.array_compact(F.array(*rule_versions)).alias("versions"),
        findings.cast(_FINDINGS_TYPE).alias("findings"),
    )


def scan_versions(
    file_versions: DataFrame, ledger_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update the ledger in `ledger_dir` and add secret `spans` to every row of `file_versions`.

    Each row is one version of a file: its `text` plus any identifying columns, such as path and
    commit. The result drops `text` and adds `blob` and `spans` (`start`, `end`, `kind`), sorted by
    start and then by rule. Findings from other rule versions are excluded.

    Texts are scanned in full regardless of length. Null text is treated as the empty blob and has
    no spans. Duplicate rows are preserved, other columns may be null, and empty input returns no
    rows.
    """
    kinds = [rule.kind for rule in rules]
    if not 0 < len(set(kinds)) == len(kinds) <= _MAX_RULES:
        raise ValueError(f"give 1 to {_MAX_RULES} rules of different kinds")
    spark = file_versions.sparkSession
    empty_ledger = spark.range(0).select(
        F.inline(F.array().cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
    )
    empty_ledger.write.parquet(ledger_dir, mode="ignore")
    blob = content_hash(text_or_empty()).alias("blob")
    hashed_df = file_versions.select(
        *map(column, columns_except(file_versions, ["text", "blob"])), blob
    )
    blob_refs, metrics = materialize_with_metrics(
        hashed_df.select(pack_row_struct(hashed_df, ["spans"]), "blob")
    )

    unseen = Lookup.of(
        _find_unscanned_blobs(blob_refs, read_ledger(spark, ledger_dir), rules)
    )
    if unseen.row_count:
        contents = file_versions.select(blob, text_or_empty().alias("text"))
        if not unseen.is_broadcast and 2 * unseen.row_count < metrics["rows"]:
            contents = _apply_bloom_filter(contents, unseen)
        _scan(contents, unseen, rules).write.parquet(ledger_dir, mode="append")

    kind_by_version = F.create_map(
        *(F.lit(x) for rule in rules for x in (rule.version, rule.kind))
    )
    findings = read_ledger(spark, ledger_dir).select("blob", F.inline("findings"))
    findings = findings.withColumn(
        "kind", F.try_element_at(kind_by_version, F.col("version"))
    )
    spans = in_order(F.collect_set(F.struct("start", "end", "kind")), kinds).alias(
        "spans"
    )
    spans_by_blob = Lookup.of(
        findings.filter("kind IS NOT NULL").groupBy("blob").agg(spans)
    )
    empty_spans = F.array().cast(spans_by_blob.table.schema["spans"].dataType)
    return spans_by_blob.attach(blob_refs, "blob").select(
        "row.*", F.coalesce("spans", empty_spans).alias("spans")
    )
