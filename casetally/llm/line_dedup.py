"""Removing the lines that many documents share, with built-in functions only.

Lines are reduced to hashes. These are range-partitioned and sorted by document and position, so
that one pass over a hash's run sees its first occurrence in the corpus and in each document. The
outcome is a small bitmap for every document that loses a line. Text takes part only in the last
step, which applies the bitmaps.

A document is a ``doc_id`` together with a text: rows equal in both are one document and get the
same result, and rows that share an id, or have none, but differ in text are different documents.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    bit_count,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    expr,
    flatten,
    get,
    getbit,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from casetally.llm.columns import (
    ASCII_WHITESPACE,
    evaluate_once,
    split_lines,
    text_hash,
    text_or_empty,
    with_lookup,
)
from casetally.session import get_shuffle_partitions
from casetally.sources.scratch import materialize

# Hot lines are sought in one document out of so many. Only speed depends on what is found.
SAMPLING_INTERVAL = 32
# Bounds the broadcast of hot lines. A line beyond them fills under a sixteenth of a mean task.
HOT_LINES_PER_PARTITION = 16

_HASH_COLUMNS = ["hash_high", "hash_low"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_KEEP_ALL_MASK = -1


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Which lines stay: ``doc_id``, ``text_hash`` and ``keep`` of each document that loses any.

    A line's key is the line without blanks at its ends and with A-Z in lower case. Lines go if
    their key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. With ``keep_first``, a key's first line in the order of ``doc_id`` stays.

    Bit ``n % 64`` of word ``n // 64`` is set if line ``n`` stays. ``keep`` lists, in order, the
    ``word`` and ``bits`` of only those words that are not all ones.
    """
    lines = _shard_hot_lines(materialize(_hash_lines(docs, min_chars)), min_documents)
    run = Window.partitionBy(*_HASH_COLUMNS, "shard").orderBy(
        *_DOCUMENT_KEY, "position"
    )
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    document = struct(*_DOCUMENT_KEY)
    marked = (
        lines.repartitionByRange(*_HASH_COLUMNS, "shard")
        .sortWithinPartitions(*_HASH_COLUMNS, "shard", *_DOCUMENT_KEY, "position")
        .withColumn(
            "first_in_corpus", (row_number().over(run) == 1) & (col("shard") == 0)
        )
        .withColumn("first_in_document", ~document.eqNullSafe(lag(document).over(run)))
        .withColumn("documents", count_if("first_in_document").over(whole_run))
    )
    spared = col("first_in_corpus") & lit(keep_first)
    dropped = marked.where(
        (col("is_hot") | (col("documents") >= min_documents)) & ~spared
    )
    return (
        dropped.groupBy(*_DOCUMENT_KEY, shiftright("position", 6).alias("word"))
        .agg(expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep"))
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line with a long enough key. 128 bits keep a trillion keys apart."""
    trimmed = btrim("line", lit(ASCII_WHITESPACE))
    is_ascii = length("line") == octet_length("line")
    key = when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    return (
        docs.select(
            "doc_id",
            text_hash().alias("text_hash"),
            split_lines(text_or_empty()).alias("lines"),
        )
        .select(*_DOCUMENT_KEY, posexplode_outer("lines").alias("position", "line"))
        .where(length(trimmed) >= min_chars)
        .select(*_DOCUMENT_KEY, "position", key.alias("key"))
        .select(
            xxhash64("key").alias("hash_high"),
            xxhash64(lit("low"), "key").alias("hash_low"),
            *_DOCUMENT_KEY,
            "position",
        )
    )


def _shard_hot_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Spread the occurrences of hot lines over shards, so that no run fills a task.

    A line ``is_hot`` if a sample alone shows it in enough documents, so it needs no further count.
    Its occurrences after the first sampled document get shards from 1 up. Shard 0 keeps the few
    before, among them the first of all, and the whole run of every other line.
    """
    partitions = get_shuffle_partitions(lines.sparkSession)
    document = struct(*_DOCUMENT_KEY)
    sampled = pmod(xxhash64(*_DOCUMENT_KEY), lit(SAMPLING_INTERVAL)) == 0
    hot = (
        lines.where(sampled)
        .groupBy(*_HASH_COLUMNS)
        .agg(
            count_distinct(document).alias("seen"), F.min(document).alias("first_seen")
        )
        .where(col("seen") >= min_documents)
        .orderBy(desc("seen"), *_HASH_COLUMNS)
        .limit(HOT_LINES_PER_PARTITION * partitions)
    )
    shard = 1 + pmod(
        F.hash(*_DOCUMENT_KEY, "position"), lit(HOT_LINES_PER_PARTITION * partitions)
    )
    return lines.join(broadcast(hot), _HASH_COLUMNS, "left").select(
        *lines.columns,
        when(document > col("first_seen"), shard).otherwise(0).alias("shard"),
        col("seen").isNotNull().alias("is_hot"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the rest joined by line feeds."""
    text = text_or_empty()

    def outcome(match: Column) -> dict[str, Column]:
        keep = match["keep"]
        dropped = aggregate(
            keep, lit(0), lambda n, entry: n + 64 - bit_count(entry["bits"])
        )
        kept_text = evaluate_once(
            _expand_bitmap(keep), lambda words: _filter_lines(text, words)
        )
        return {
            "n_lines": size(split_lines(text)).cast("long"),
            "n_dropped": coalesce(dropped, lit(0)).cast("long"),
            "kept_text": when(keep.isNull(), text).otherwise(kept_text),
        }

    same_document = {"doc_id": col("doc_id"), "text_hash": text_hash()}
    return with_lookup(docs, bitmaps, same_document, outcome)


def _expand_bitmap(keep: Column) -> Column:
    """The bitmap as a plain array of words, up to the last one that is stored."""

    def with_gap(entry: Column, index: Column) -> Column:
        previous = coalesce(get(keep, index - 1)["word"], lit(-1))
        gap = array_repeat(
            lit(_KEEP_ALL_MASK).cast("long"), entry["word"] - previous - 1
        )
        return concat(gap, array(entry["bits"]))

    return flatten(transform(keep, with_gap))


def _filter_lines(text: Column, words: Column) -> Column:
    def stays(_: Column, position: Column) -> Column:
        bits = coalesce(get(words, shiftright(position, 6)), lit(_KEEP_ALL_MASK))
        return getbit(bits, position % 64) == 1

    return array_join(F.filter(split_lines(text), stays), "\n")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """``keep_bitmaps`` and ``apply_bitmaps`` in one.

    A null or empty text is one empty line. A document that loses every line stays, as an empty
    text.
    """
    bitmaps = build_keep_bitmaps(docs, min_documents, min_chars, keep_first)
    return apply_bitmaps(docs, materialize(bitmaps))
