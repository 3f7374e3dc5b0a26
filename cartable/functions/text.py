"""String normalisation and naming helpers."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    java_method,
    length,
    lit,
    lpad,
    regexp_replace,
    sha2,
    substr,
    substring,
    trim,
    upper,
    when,
)

# Spaces, tabs, line breaks and no-break spaces.
WHITESPACE_PATTERN = r"[ \t\v\x{A0}\x{2007}\x{202F}]+"

# Text containing only code points below the combining marks (U+0300) is already in NFC.
NFC_CANDIDATE_PATTERN = r"[^\x00-\x{2FF}]"

# Single-spaced words of upper-case letters, digits and punctuation. Most values are already in this form.
NORMALISED_WORD_PATTERN = f"[{ascii_uppercase}ÀÂÄÇÈÉÊËÎÏÔÖÙÛÜ{digits}'./-]++"
NORMALISED_TEXT_PATTERN = f"{NORMALISED_WORD_PATTERN}(?: {NORMALISED_WORD_PATTERN})*+"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalise_nfc(text: Column) -> Column:
    """Normalise text to Unicode NFC using the ICU library that ships with Spark."""
    composed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(text.rlike(NFC_CANDIDATE_PATTERN), composed).otherwise(text)


def tidy(text: Column) -> Column:
    """Normalise text to NFC, collapse whitespace, trim and upper-case it. Blank strings become null."""
    normalised = upper(
        trim(regexp_replace(normalise_nfc(text), WHITESPACE_PATTERN, " "))
    )
    return when(is_full_match(text, NORMALISED_TEXT_PATTERN), text).when(
        ~is_full_match(text, f"(?:{WHITESPACE_PATTERN})?"), normalised
    )


def pad_code(code: Column, width: int) -> Column:
    """Left-pad a code with zeros to `width`, without truncating longer codes."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark, if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def null_as_empty(text: Column) -> Column:
    """Replace null with an empty string so that both produce the same join key."""
    return coalesce(text, lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *(when(condition, lit(name)) for name, condition in conditions.items())
    )


def folder_name(text: Column) -> Column:
    """Build a unique partition directory name from a readable slug and a hash of the full value.

    Raw strings are unsafe as directory names: empty strings are read back as null, long values are rejected,
    and names that differ only in case or Unicode form collide on some file systems.
    """
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]+", "-"), 1, 24)
    return concat(slug, lit("_"), sha2(text, 224))
