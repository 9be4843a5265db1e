"""Judging documents by rules and by their likeness to trusted text, with built-in functions only.

Likeness is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one of
trusted text and one of the raw corpus, as in Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). Here it is divided by the document's length and held to a threshold,
so every document gets the same verdict on every run.

Counting shuffles one row per bucket and task, and scoring shuffles nothing.
"""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count_if,
    explode_outer,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from casetally.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    split_lines,
    extract_matches,
    unique_column_name,
    text_or_empty,
    split_words,
)

NUM_BUCKETS = 1 << 15
# Runs of punctuation count as unigrams too, so that each collects its evidence in one bucket.
PUNCTUATION_RUN_PATTERN = r"\p{Punct}{2,}"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5


def _combine_hashes(first: Column, second: Column, shift: int = 1) -> Column:
    """The hash of two hashes in order. They are mixed already, so a shift is all that it takes."""
    return shiftleft(first, shift).bitwiseXOR(second)


def digest(text: Column) -> Column:
    """A struct of all that the rules and the ratio need of a text's words, so it is split once.

    ``words``, ``pairs`` of neighbours and ``marks`` are arrays of hashes, in which case counts.
    """

    def hashes(tokens: Column) -> Column:
        return transform(tokens, lambda token: xxhash64(token))

    def fields(words: Column, word_chars: Column) -> Column:
        later = F.slice(words, 2, size(words))
        return struct(
            words.alias("words"),
            transform(
                later, lambda word, n: _combine_hashes(get(words, n), word)
            ).alias("pairs"),
            hashes(extract_matches(text, PUNCTUATION_RUN_PATTERN)).alias("marks"),
            word_chars.alias("word_chars"),
        )

    def of_words(words: Column) -> Column:
        return evaluate_once(
            hashes(words), lambda hashed: fields(hashed, length(array_join(words, "")))
        )

    return evaluate_once(split_words(text), of_words)


def _concat_ngrams(digested: Column) -> Column:
    return concat(digested["words"], digested["pairs"], digested["marks"])


def _bucket(ngram: Column, buckets: int) -> Column:
    return ngram.bitwiseAND(buckets - 1).cast("int")


def with_ngram_buckets(texts: DataFrame, buckets: int, *carried: Column) -> DataFrame:
    """One row per n-gram, with the carried columns and its ``bucket`` among a power of two.

    The n-grams are those of ``digest``, hashed as rows so that generated code does the work.
    """
    text = text_or_empty()
    words = col("words")
    place = col("place")
    split = texts.select(
        struct(*carried).alias("carried"),
        split_words(text).alias("words"),
        extract_matches(text, PUNCTUATION_RUN_PATTERN).alias("marks"),
    )
    unigram = xxhash64("token")
    bigram = _combine_hashes(xxhash64(get(words, place - 1)), unigram)
    ngrams = array(unigram, when(place.between(1, size(words) - 1), bigram))
    return (
        split.select(
            "*", posexplode_outer(concat("words", "marks")).alias("place", "token")
        )
        .where("token IS NOT NULL")
        .select("carried", explode_outer(ngrams).alias("ngram"))
        .where("ngram IS NOT NULL")
        .select("carried.*", _bucket(col("ngram"), buckets).alias("bucket"))
    )


@dataclass(frozen=True)
class LikelihoodRatio:
    """For each bucket, the logarithm of how much likelier it is in trusted than in raw text."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        is_trusted: Column,
        is_raw: Column | bool = True,
        buckets: int = NUM_BUCKETS,
        smoothing: float = 2.0,
    ) -> Self:
        """Count every n-gram in one pass. Only the ``buckets`` totals are collected.

        A text may be trusted, part of the raw corpus, or both. Raw counts are scaled to the size of
        the trusted text before ``smoothing`` is added to both, so a bucket with little evidence has
        a ratio near 1. Without trusted or raw text, all do.
        """
        roles = is_trusted.alias("trusted"), lit(is_raw).alias("raw")
        counts = (
            with_ngram_buckets(texts, buckets, *roles)
            .groupBy("bucket")
            .agg(count_if("trusted").alias("trusted"), count_if("raw").alias("raw"))
            .collect()
        )
        in_trusted = sum(row.trusted for row in counts)
        in_raw = sum(row.raw for row in counts)
        log_ratios = [0.0] * buckets
        for row in counts if in_raw else ():
            expected = row.raw * in_trusted / in_raw
            log_ratios[row.bucket] = math.log(
                (row.trusted + smoothing) / (expected + smoothing)
            )
        return cls(tuple(log_ratios))

    def score(self, digested: Column) -> Column:
        """The mean log-ratio of the n-grams in a text's ``digest``, or 0 if it has none."""
        # The optimizer folds this into one constant array, where a list would be a node per bucket.
        table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")

        def add(total: Column, ngram: Column) -> Column:
            return total + get(table, _bucket(ngram, len(self.log_ratios)))

        def mean(ngrams: Column) -> Column:
            return aggregate(ngrams, lit(0.0), add) / greatest(size(ngrams), lit(1))

        return evaluate_once(_concat_ngrams(digested), mean)


def compute_text_statistics(text: Column, digested: Column) -> dict[str, Column]:
    """The counts that the rules rest on. All are 0 for a null or empty text.

    They are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``,
    the lines with a word that equal an earlier line; and ``n_repeat_words``, the words inside any
    five-word window that occurs twice or more.
    """
    worded_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(digested["words"]),
        "word_chars": digested["word_chars"],
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": evaluate_once(worded_lines, _count_duplicates),
        "n_repeat_words": evaluate_once(
            digested["pairs"], _count_words_in_repeated_windows
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(pairs: Column) -> Column:
    """A window's hash is that of three pairs that cover it. Most texts are spared the sorting."""
    windows = transform(
        F.slice(pairs, WINDOW_WORDS - 1, size(pairs)),
        lambda last, start: _combine_hashes(
            _combine_hashes(get(pairs, start), get(pairs, start + 2), 2), last, 2
        ),
    )
    return evaluate_once(
        windows,
        lambda each: when(
            _count_duplicates(each) > 0,
            evaluate_once(_find_duplicate_indexes(each), _count_covered_words),
        ).otherwise(0),
    )


def _find_duplicate_indexes(values: Column) -> Column:
    """The ascending indexes of the values that occur more than once."""

    def with_equal_neighbour(entries: Column) -> Column:
        def has_twin(entry: Column, n: Column) -> Column:
            before = get(entries, n - 1)
            after = get(entries, n + 1)
            return (entry["value"] == before["value"]) | (
                entry["value"] == after["value"]
            )

        return F.filter(entries, has_twin)["place"]

    placed = transform(
        values, lambda value, n: struct(value.alias("value"), n.alias("place"))
    )
    return sort_array(evaluate_once(sort_array(placed), with_equal_neighbour))


def _count_covered_words(starts: Column) -> Column:
    """The number of words under the windows that begin at these ascending places."""
    own_words = transform(
        starts, lambda start, n: least(get(starts, n + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(own_words, lit(0), lambda total, words: total + words)


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    min_log_ratio: float = -0.25,
    min_words: int = 10,
    max_repeated_percent: int = 20,
) -> DataFrame:
    """Add the ``text_statistics``, ``base_failed``, ``log_ratio`` and the verdict ``kept``.

    A document fails the base rules if it is too short, as a null or empty one is, or if too many of
    its words are in repeats. It is kept if it passes them and reaches ``min_log_ratio``; a tie
    with any limit passes. 0 means as much like trusted text as like the corpus, so the default
    only drops what is clearly unlike it.
    """
    too_short = col("n_words") < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeated_percent * col("n_words")
    name = unique_column_name(docs, "digest")
    return (
        # As the output of a generator, the digest is made once however many expressions use it.
        docs.withColumn(name, explode_outer(array(digest(text_or_empty()))))
        .withColumns(compute_text_statistics(text_or_empty(), col(name)))
        .withColumn("base_failed", too_short | repetitive)
        .withColumn("log_ratio", model.score(col(name)))
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
        .drop(name)
    )
