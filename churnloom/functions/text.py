"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UNCASED_CHARACTER = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    # Fast path: nearly all values start and end with visible ASCII, and this check costs half as much as trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.nullif(strip(text), F.lit("")))


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters: ``e-commerce`` becomes ``E-Commerce`` and ``b2b`` becomes ``B2B``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after every uncased
    character. A single capitalised word, by far the most common input, is returned unchanged as a fast path.
    """
    spaced = F.regexp_replace(text, _UNCASED_CHARACTER, "$1 ")
    capitalised = F.regexp_replace(F.initcap(spaced), _UNCASED_CHARACTER + " ", "$1")
    return F.when(text.rlike(r"^[A-Z][a-z]*\z"), text).otherwise(capitalised)


def first_match(text: Column, pattern: str) -> Column:
    """Return capture group 1 of the first match of ``pattern``, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def words(text: Column, min_length: int = 3) -> Column:
    """Tokenise text into lowercase words of at least ``min_length`` letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{{min_length},}}"), 0)
