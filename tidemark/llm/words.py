"""Words of a text as built-in column expressions; only A-Z is lower-cased, other scripts stay as they are."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What parts words: every ASCII character but letters and digits. Characters beyond ASCII belong to words.
PARTING = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def lowered(text: Column | str) -> Column:
    """The text with A-Z, and no other letters, lower-cased; empty for null."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column | str) -> Column:
    """array<string> of the lower-cased text's words; empty for null."""
    return F.array_remove(F.split(lowered(text), PARTING), "")


def piece_count(text: Column | str) -> Column:
    """Number of pieces between ASCII white space (0 for null)."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")
