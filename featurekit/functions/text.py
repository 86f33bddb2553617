"""Tokenising and term hashing as column expressions.

Tokens: the text is lower-cased with full, locale-independent case mapping
(Spark's ``lower``), then split at every single whitespace character among
space, tab, newline, vertical tab, form feed and carriage return.  Empty tokens
before or between separators are kept and trailing ones dropped, as the
Spark ML ``Tokenizer`` does: ``''`` gives ``['']`` and a
whitespace-only text gives ``[]``.  No-break spaces and punctuation stay
inside tokens.  NULL text gives NULL tokens.

Term buckets: the non-negative remainder of Spark SQL's ``hash`` (Murmur3
x86 32-bit, seed 42, over the UTF-8 bytes, each tail byte mixed as its own
sign-extended block) modulo the bucket count.  This is the hashing the legacy
``HashingTF`` used, so bucket numbers stay stable across Spark versions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator characters: space, tab, newline, vertical tab, form feed, CR.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def tokenize(text: str | Column) -> Column:
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    stripped = F.regexp_replace(t, SEPARATOR_CLASS + "+\\z", "")
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR_CLASS, -1))
    )


def term_bucket(token: str | Column, num_buckets: int) -> Column:
    """Hash bucket of a token in ``[0, num_buckets)``."""
    t = F.col(token) if isinstance(token, str) else token
    return F.pmod(F.hash(t), F.lit(num_buckets)).cast("int")


def clean_label(label: str | Column) -> Column:
    """A label without white space at either end, no-break spaces included, in
    lower case; NULL if nothing is left."""
    t = F.col(label) if isinstance(label, str) else label
    return F.nullif(F.lower(F.regexp_replace(t, "^\\p{IsWhite_Space}+|\\p{IsWhite_Space}+\\z", "")), F.lit(""))
