"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\v\f\r"

# A word is a run of characters outside ASCII_WHITESPACE, which is exactly Java's \s class.
WORD_PATTERN = r"\S+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish documents with null or duplicate ids."""
    return xxhash64(text_or_empty())


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split text into the words matched by ``WORD_PATTERN``.

    Splitting on a single literal character is twice as fast as extracting regex matches.
    """
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return split(text, "\n", -1)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once per row, no matter how often ``func`` references it.

    A projection does not guarantee this: the optimizer may inline it into a lambda function, where
    it is recomputed for every element and makes the cost quadratic.
    """
    return transform(array(expr), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns returned by ``build_columns(match)``.

    ``match`` is the matching lookup row, or null. ``join_keys`` maps the lookup's key columns to
    expressions over ``df``, compared with null-safe equality. The lookup row is packed into one
    struct, so its column names cannot collide with those of ``df``.
    """
    match_name = unique_column_name(df, "match")
    match = col(match_name)
    join_condition = reduce(
        and_, (expr.eqNullSafe(match[key]) for key, expr in join_keys.items())
    )
    joined_df = df.join(
        lookup_df.select(struct("*").alias(match_name)), join_condition, "left"
    )
    return joined_df.withColumns(build_columns(match)).drop(match_name)
