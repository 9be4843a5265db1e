"""Build normalized labels, case keys and lists from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

from casetally.functions import ColumnOrName, as_column

# The characters with the Unicode White_Space property. Spark's own trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def label(text: ColumnOrName) -> Column:
    """Normalize free text for comparison: trim, lowercase and replace null with an empty string."""
    return or_empty(lower(trim_whitespace(text)))


def case_key(
    regimen: ColumnOrName, mrn: ColumnOrName, service_date: ColumnOrName
) -> Column:
    """Build the exact-match key ``regimen|mrn|date`` that groups orders into cases.

    The key is null when the MRN is null, so orders for unknown patients never match each other.
    """
    separator = lit("|")
    date_text = as_column(service_date).cast("string")
    return concat(or_empty(regimen), separator, mrn, separator, or_empty(date_text))


def to_comma_separated(values: ColumnOrName) -> Column:
    """Join an array of strings with commas, sorted for deterministic output."""
    return array_join(sort_array(values), ", ")


def words(text: ColumnOrName, token_pattern: str = r"[\p{L}\p{N}]+") -> Column:
    """Extract distinct lowercase tokens. By default, a token is a run of letters and digits."""
    return array_distinct(
        regexp_extract_all(lower(or_empty(text)), lit(token_pattern), 0)
    )
