"""Convert conversations into training examples, one per assistant reply.

A turn is formatted as `<turn>role<text>text</turn>` plus a newline. In roles and texts, a `<` that
starts one of these delimiters is escaped as `&lt;`, and an `&` that starts `&lt;` or `&amp;` as
`&amp;`. Nothing else changes, so content cannot inject a turn and escaping is reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.columns import text_or_empty
from airledger.llm.spans import running_sums

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"
ASSISTANT = "assistant"

# Conversations with more replies are split across tasks in blocks of this size.
MAX_REPLIES_PER_TASK = 16

_TURN_SUFFIX = TURN_END + "\n"


def escape(text: Column) -> Column:
    delimiter_pattern = "|".join(
        delimiter[1:] for delimiter in (TURN_START, TEXT_START, TURN_END)
    )
    amp_escaped = F.regexp_replace(text, "&(?=lt;|amp;)", "&amp;")
    return F.regexp_replace(amp_escaped, f"<(?={delimiter_pattern})", "&lt;")


def unescape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a formatted transcript into turns, each with its original `role` and `text`."""
    pattern = F.lit(f"(?s){TURN_START}(.*?){TEXT_START}(.*?){_TURN_SUFFIX}")
    roles, texts = (
        F.regexp_extract_all(transcript, pattern, group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")),
    )


def extract_trainable_text(
    text: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def _format_transcripts(conversations: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Build each conversation's `transcript` and the `targets` that mark where its examples end."""
    role = F.coalesce("role", F.lit("")).alias("role")
    turn = F.struct(F.col("turn").isNull(), "turn", role, text_or_empty().alias("text"))
    turns = F.sort_array(F.collect_list(turn)).alias("turns")
    grouped_df = conversations.groupBy("conv_id").agg(turns)

    def format_turn(turn: Column) -> Column:
        body = escape(turn["text"])
        parts = (
            F.lit(TURN_START),
            escape(turn["role"]),
            F.lit(TEXT_START),
            body,
            F.lit(_TURN_SUFFIX),
        )
        loss_length = F.when(turn["role"] == ASSISTANT, F.length(body))
        return F.struct(F.concat(*parts).alias("text"), loss_length.alias("loss"))

    def build_target(end: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("n_turns"),
            end.alias("end"),
            F.col("turns")[index]["loss"].alias("loss"),
            (index + 1 == F.size("turns")).alias("is_last"),
        )

    def should_emit(target: Column) -> Column:
        return target["loss"].isNotNull() | (target["is_last"] & F.lit(keep_unanswered))

    formatted_df = grouped_df.select(
        "conv_id", F.transform("turns", format_turn).alias("turns")
    )
    end_offsets = running_sums(F.transform("turns.text", lambda text: F.length(text)))
    targets = F.filter(F.transform(end_offsets, build_target), should_emit)
    transcript = F.array_join("turns.text", "").alias("transcript")
    return formatted_df.select("conv_id", transcript, targets.alias("targets"))


def expand_replies(
    conversations: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per assistant turn, with earlier turns as context and loss on the reply.

    Reads `conv_id`, `turn`, `role` and `text`, and ignores other columns. Returns `conv_id`,
    `n_turns`, `text`, the loss mask [`loss_start`, `loss_end`) in code points, and `is_whole`, which
    is true if no turn follows. With `keep_unanswered`, a conversation that doesn't end with a reply
    gets an extra example with the full transcript and an empty mask, so that no turn is lost.

    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows are separate
    turns, a null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Empty input returns no rows. Each example is one row, so a conversation must fit
    in a task's memory; the quadratic work of materializing its prefixes is distributed across tasks.
    """
    n_targets = F.size("targets")
    block_start = F.col("block")
    block_starts = F.sequence(
        F.lit(0), F.greatest(n_targets - 1, F.lit(0)), F.lit(MAX_REPLIES_PER_TASK)
    )
    blocks = _format_transcripts(conversations, keep_unanswered).withColumn(
        "block", F.explode(block_starts)
    )
    targets = F.slice("targets", block_start + 1, MAX_REPLIES_PER_TASK)
    prefix = F.substring("transcript", 1, F.array_max(targets["end"]))
    blocks = blocks.select(
        "conv_id", "block", prefix.alias("transcript"), targets.alias("targets")
    )
    overflow_blocks = blocks.filter(block_start > 0).repartition("conv_id", "block")
    examples = (
        blocks.filter(block_start == 0)
        .union(overflow_blocks)
        .select("*", F.inline("targets"))
    )
    loss_end = F.col("end") - len(_TURN_SUFFIX)
    return examples.select(
        "conv_id",
        F.col("n_turns").cast("bigint"),
        F.substring("transcript", 1, F.col("end")).alias("text"),
        (loss_end - F.coalesce("loss", F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        F.col("is_last").alias("is_whole"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct and checksum each conversation from examples built with `keep_unanswered`.

    Returns `n_turns` and `turns_sha256` (over role, newline, text, newline for each turn),
    `loss_chars` and `loss_sha256` (over all trainable text in order), and `formatted_chars` and
    `n_examples` (the total length and count of its examples).
    """
    text = F.col("text")
    serialized_turns = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    parsed_df = examples.select(
        "conv_id",
        F.length(text).alias("chars"),
        F.when(F.col("is_whole"), parse_turns(text)).alias("turns"),
        extract_trainable_text(text, F.col("loss_start"), F.col("loss_end")).alias(
            "trained"
        ),
    )
    digest = F.sha2(F.array_join(serialized_turns, ""), 256)
    turns_summary = F.struct(F.size("turns").alias("n"), digest.alias("digest"))
    parsed_df = parsed_df.withColumn(
        "whole", F.when(F.isnotnull("turns"), turns_summary)
    ).drop("turns")
    ordered_replies = F.sort_array(F.collect_list(F.struct("chars", "trained")))[
        "trained"
    ]
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(ordered_replies, "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return aggregated_df.select(
        "conv_id",
        F.col("whole.n").cast("bigint").alias("n_turns"),
        F.col("whole.digest").alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
