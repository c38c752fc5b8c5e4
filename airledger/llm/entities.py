"""Detect protected entities (PII): email and IP addresses, card and phone numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.llm.spans import MATCHES_TYPE, find_matches, let

ENTITY_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){11,}+"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        number = digit.cast("int")
        return F.when(i % 2 == 0, number).otherwise(
            2 * number % 10 + (number >= 5).cast("int")
        )

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        has_valid_checksum = (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )
        return F.length(digits).between(12, 19) & has_valid_checksum

    return let(_extract_digits(value), is_valid_number)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def find_entities(text: Column) -> Column:
    """Return the spans of all protected entities in a non-null text, grouped by kind."""

    def filter_valid(matches: Column, is_valid: Callable[[Column], Column]) -> Column:
        return F.filter(matches, lambda span: is_valid(span["value"]))

    numeric_spans = F.concat(
        filter_valid(find_matches(text, _IP_PATTERN, "ip"), _is_ip),
        filter_valid(find_matches(text, _CARD_PATTERN, "card"), _is_card),
        filter_valid(find_matches(text, _PHONE_PATTERN, "phone", ["+"]), _is_phone),
    )
    numeric_spans = F.when(text.rlike("[0-9]"), numeric_spans).otherwise(
        F.array().cast(MATCHES_TYPE)
    )
    return F.concat(find_matches(text, _EMAIL_PATTERN, "email", ["@"]), numeric_spans)


def entity_name(span: Column) -> Column:
    """Return the canonical `kind:value` name of a span's entity, ignoring case and formatting."""
    kind, value = span["kind"], span["value"]
    normalized = F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        F.lower(value)
    )
    return F.concat_ws(":", kind, normalized)
