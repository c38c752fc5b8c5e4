"""Exceptions and reporting helpers for invalid input and row count mismatches."""

import logging

from pyspark.sql import DataFrame

from airledger.scratch import persistent_scratch_folder

log = logging.getLogger(__name__)

MAX_EXAMPLES_SHOWN = 20


class UnusableInput(Exception):
    """Raised when a job in strict mode encounters invalid files or responses."""


class CountMismatch(Exception):
    """Raised when a job's output row count differs from its input row count."""


def report_problems(problems: DataFrame, description: str, strict: bool) -> None:
    """Log any `problems` as a warning, or raise `UnusableInput` if `strict`.

    If there are more than `MAX_EXAMPLES_SHOWN`, truncate the message, write the full list to
    Parquet and include its path.
    """
    examples = (
        problems.orderBy(problems.columns[0]).limit(MAX_EXAMPLES_SHOWN + 1).collect()
    )
    if not examples:
        return
    lines = [
        ", ".join(f"{name}={value!r:.300}" for name, value in row.asDict().items())
        for row in examples[:MAX_EXAMPLES_SHOWN]
    ]
    if len(examples) > MAX_EXAMPLES_SHOWN:
        folder = persistent_scratch_folder(problems.sparkSession, "problems")
        problems.write.parquet(folder)
        lines.append(f"and more; all of them are in {folder}")
    message = "\n  ".join([f"{description}:", *lines])
    if strict:
        raise UnusableInput(message)
    log.warning("%s", message)


def require_same_count(description: str, expected: int, actual: int) -> None:
    if expected != actual:
        raise CountMismatch(f"{description}: expected {expected} rows, found {actual}")
