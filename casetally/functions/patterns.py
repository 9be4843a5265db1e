"""Convert rate-card patterns to Java regular expressions.

Rate cards assume ASCII word boundaries: ``CT`` still matches as a whole word next to an accented
letter or a Chinese character. Java's ``\\b`` treats those as word characters, so boundaries are
rewritten as lookarounds on the ASCII-only ``\\w``. The rewrite is done in SQL because tenant
patterns come from a table; Catalyst constant-folds it for literal patterns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_reflect

from casetally.functions import quoted

# CASE_INSENSITIVE (ASCII only), MULTILINE and DOTALL.
FLAGS = "ims"

# Consumes whole escapes and character classes, so that a match never starts inside one.
_PREFIX_PATTERN = r"(?s)\G((?:[^\\\[]++|\\.|\[(?:[^\]\\]|\\.)*+\])*?)"

# The first rewrite is a cheaper special case of the second, for a boundary at the start of a word.
_BOUNDARY_REWRITES = (
    (r"\\b(?=\w(?![?*{]))", r"(?<!\\w)"),
    (r"\\b", r"(?:(?<=\\w)(?!\\w)|(?<!\\w)(?=\\w))"),
    (r"\\B", r"(?:(?<=\\w)(?=\\w)|(?<!\\w)(?!\\w))"),
)

# Any remaining \b is inside a character class, where it means a backspace.
_BACKSPACE_REWRITE = (r"(?<!\\)((?:\\\\)*)\\b", r"$1\\x08")


def to_java_regex(pattern: str, flags: str) -> str:
    """Build a SQL expression that rewrites a pattern with ASCII word boundaries and inline flags.

    Both arguments are SQL expressions, such as a column name or a string literal.
    """
    for boundary, lookaround in _BOUNDARY_REWRITES:
        search_regex = quoted(_PREFIX_PATTERN + boundary)
        replacement = quoted("$1" + lookaround)
        pattern = f"regexp_replace({pattern}, {search_regex}, {replacement})"
    pattern = f"regexp_replace({pattern}, {quoted(_BACKSPACE_REWRITE[0])}, {quoted(_BACKSPACE_REWRITE[1])})"
    return f"concat('(?', {flags}, ')', {pattern})"


def is_valid_regex(regex: Column) -> Column:
    """Return whether the regex compiles. Matching against an invalid regex would fail the job."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), regex
    ).isNotNull()
