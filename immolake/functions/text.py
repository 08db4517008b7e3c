"""Unicode-aware text cleaning."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, as_column, first_matching_label

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    text = as_column(text)
    whitespace = F.lit(WHITESPACE)
    # Trimming by a set of characters is slow, and most values do not need it.
    needs_trim = whitespace.contains(text.substr(1, 1)) | whitespace.contains(
        text.substr(-1, 1)
    )
    return F.when(needs_trim, F.btrim(text, whitespace)).otherwise(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text."""
    return F.lower(trim(text))


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents by applying NFD normalization and dropping non-spacing marks.

    Spark has no normalization function, so this calls the ICU library that Spark 4 ships with.
    """
    text = as_column(text)
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    compatibility = F.lit(False)
    decomposed = F.java_method(normalizer, F.lit("decompose"), text, compatibility)
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(
        has_non_ascii, F.regexp_replace(decomposed, r"\p{Mn}+", "")
    ).otherwise(text)


def map_aliases(text: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Replace values that exactly match an alias, leaving other values unchanged."""
    if not aliases:
        return as_column(text)
    alias_map = F.create_map(*map(F.lit, chain.from_iterable(aliases.items())))
    return F.coalesce(F.try_element_at(alias_map, as_column(text)), text)


def canonicalize(text: ColumnOrName, patterns: Mapping[str, str]) -> Column:
    """Replace the entire value with a pattern's canonical name if it contains a match."""
    for pattern, canonical_name in patterns.items():
        replacement = canonical_name.replace("\\", "\\\\").replace("$", "\\$")
        text = F.regexp_replace(text, rf"(?s)\A.*?(?:{pattern}).*", replacement)
    return as_column(text)


def first_matching_keyword(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the first keyword, in list order, found in the lowercased text, or null."""
    lowercased = F.lower(text)
    return first_matching_label(
        {keyword: lowercased.contains(keyword) for keyword in keywords}
    )


def fingerprint(*columns: ColumnOrName) -> Column:
    """Hash string columns to a 32-byte SHA-256 digest, distinguishing nulls from empty strings."""
    # Neither byte is valid in UTF-8, so distinct rows never concatenate to the same string.
    separator = F.expr("string(X'FE')")
    null_marker = F.expr("string(X'FF')")
    concatenated = F.call_function(
        "array_join", F.array(*columns), separator, null_marker
    )
    return F.unhex(F.sha2(concatenated, 256))
