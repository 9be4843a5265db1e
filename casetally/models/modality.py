"""Infer the modality of regimen names that the rate card does not match.

Matched names are the training set and provide two signals. The first is keywords: words matched by
a rate rule, industry synonyms (which cannot be learned that way and come from a short list), and
typos of either. The second is words such as "3T" or "open" that only co-occur with a modality.
These count only if every word in the name has been seen with that modality, so "3T knee" is an MRI
and "open biopsy" is not. A name with neither signal stays ``other``, because many unmatched names
are procedures that the rate card does not price at all.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    lit,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from casetally.functions import ColumnOrName, quoted
from casetally.functions.patterns import to_java_regex
from casetally.functions.text import words
from casetally.operators.spelling import match_within_two_edits
from casetally.operators.versions import first_per_key
from casetally.plans.value import get_regimen_labels
from casetally.settings import DEFAULT_SETTINGS, UNPRICED_MODALITY, RateRule, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import materialize

# Common radiology abbreviations and synonyms, keyed by modality.
SYNONYMS = {
    "pet": ("fdg", "positron"),
    "mri": ("mr", "mra", "mrcp", "magnetic"),
    "ct": ("cta", "ccta", "hrct", "ldct"),
    "nuclear": ("spect", "scintigraphy", "hida", "muga"),
    "mammography": ("tomosynthesis",),
    "ultrasound": (
        "sonogram",
        "sonography",
        "echography",
        "échographie",
        "doppler",
        "duplex",
    ),
    "xray": ("xr", "cxr", "ray", "radiograph"),
}

# Letters with an optional leading digit, as in "3t". Bare numbers do not indicate a modality.
WORD_PATTERN = r"\p{N}?\p{L}+"

# Laterality and filler words, which do not indicate a modality even if they co-occur with one.
STOP_WORDS = (
    "left",
    "right",
    "bilateral",
    "with",
    "without",
    "contrast",
    "scan",
    "study",
    "exam",
)

# A word must occur in MIN_NAMES names to be learned, and is typical of a modality if at least
# MIN_PURITY of its names have that modality.
MIN_NAMES = 3
MIN_PURITY = 0.9
# Vote weight of a co-occurrence match, relative to 1 for an exact keyword match.
COOCCURRENCE_WEIGHT = 0.5

# Minimum word lengths for one or two arbitrary edits. In shorter words, a substitution or insertion
# is more often a different word than a typo, so only deletions and transpositions are allowed.
MIN_LENGTH_FOR_ONE_EDIT = 6
MIN_LENGTH_FOR_TWO_EDITS = 9


def _generate_edits(word: Column, replacement: str) -> Column:
    """Return one variant per position, applying ``replacement`` to the two characters there."""

    def edit_at(position: Column) -> Column:
        pair = regexp_replace(substring(word, position, 2), r"\A(.)(.?)", replacement)
        return concat(left(word, position - 1), pair, substr(word, position + 2))

    return transform(sequence(lit(1), F.length(word)), edit_at)


def _tokenize(text: ColumnOrName) -> Column:
    return words(translate(text, "-", ""), WORD_PATTERN)


def _extract_literal_words(rule: RateRule) -> list[str]:
    """Return the words from the plain-text alternatives in the rule's regex."""
    alternatives = rule.pattern.replace(r"\b", "").lower().split("|")
    return " ".join(
        text for text in alternatives if text.replace(" ", "").isalpha()
    ).split()


def _find_modality_keywords(
    matched_labels: DataFrame, settings: Settings, synonyms: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each keyword (``word``) with its ``modality`` and regimen name count (``names``)."""

    def extract_match(rule: RateRule) -> Column:
        regex = to_java_regex(
            quoted(rf"(?<!\p{{L}})(?:{rule.pattern})\p{{L}}*"), quoted(rule.flags)
        )
        matched_text = expr(f"regexp_extract(regimen, {regex}, 0)")
        return when(col("modality") == rule.modality, matched_text)

    spans = coalesce(*map(extract_match, settings.rate_card), lit(""))
    learned_keywords = matched_labels.select(
        explode(_tokenize(spans)).alias("word"), "modality"
    )
    seed_terms = [
        *synonyms.items(),
        *((rule.modality, _extract_literal_words(rule)) for rule in settings.rate_card),
    ]
    pairs = lit([[word, modality] for modality, terms in seed_terms for word in terms])
    seed_keywords = matched_labels.sparkSession.range(1, numPartitions=1).select(
        explode(pairs.cast("array<array<string>>")).alias("pair")
    )
    keywords = (
        learned_keywords.groupBy("word", "modality")
        .agg(count("*").alias("names"))
        .where(col("names") >= MIN_NAMES)
        .union(seed_keywords.selectExpr("pair[0]", "pair[1]", str(MIN_NAMES)))
    )
    return first_per_key(keywords, ["word"], ["names DESC", "modality"])


def _fuzzy_match_keywords(query_words: DataFrame, keywords: DataFrame) -> DataFrame:
    """Match each query ``word`` to its best keyword (``read_as``), allowing for typos."""
    length = F.length("read_as")
    keyword = col("read_as")
    typos = concat(_generate_edits(keyword, "$2"), _generate_edits(keyword, "$2$1"))
    spellings = array_append(
        when(length < MIN_LENGTH_FOR_TWO_EDITS, typos).otherwise(array()), keyword
    )
    variants = keywords.withColumnRenamed("word", "read_as").withColumn(
        "word", explode(spellings)
    )
    # Two-edit matches must share a prefix, or "myography" would match "tomography".
    same_prefix = left("word", lit(2)) == left(keyword, lit(2))
    edit_distance_matches = (
        match_within_two_edits(
            query_words.where(F.length("word") >= MIN_LENGTH_FOR_ONE_EDIT - 1),
            keywords.where(F.length("word") >= MIN_LENGTH_FOR_ONE_EDIT),
            "word",
            prefer="names",
        )
        .selectExpr(
            "word",
            "nearest.word read_as",
            "nearest.modality",
            "nearest.names",
            "distance",
        )
        .where(
            (col("distance") < 2) | ((length >= MIN_LENGTH_FOR_TWO_EDITS) & same_prefix)
        )
    )
    matches = variants.join(query_words, "word", "left_semi").unionByName(
        edit_distance_matches.drop("distance")
    )
    best_matches = first_per_key(
        matches, ["word"], ["word = read_as DESC", "names DESC", "read_as"]
    )
    similarity = when(col("word") == keyword, 1.0).otherwise(1 - 1 / length)
    return best_matches.select(
        "word", "modality", "read_as", similarity.alias("weight")
    )


def _infer_by_cooccurrence(
    unmatched_tokens: DataFrame, cooccurrences: DataFrame
) -> DataFrame:
    """Match multi-word names to a modality if all words co-occur with it and one is typical of it."""
    purity = col("names") / F.sum("names").over(Window.partitionBy("word"))
    is_typical = (purity >= MIN_PURITY) & (col("names") >= MIN_NAMES)
    typical_word = when(is_typical & ~col("word").isin(*STOP_WORDS), col("word"))
    return (
        unmatched_tokens.join(cooccurrences.withColumn("typical", typical_word), "word")
        .groupBy("regimen", "modality", "length")
        .agg(count("*").alias("known"), F.min("typical").alias("read_as"))
        .where("known = length AND length > 1 AND read_as IS NOT NULL")
        .select(
            "regimen", "modality", "read_as", lit(COOCCURRENCE_WEIGHT).alias("weight")
        )
    )


def infer_modalities(
    logs: ChangeLogs,
    settings: Settings = DEFAULT_SETTINGS,
    synonyms: Mapping[str, Sequence[str]] = SYNONYMS,
) -> DataFrame:
    """Return one row per unmatched regimen label, with its inferred modality and estimated value.

    ``evidence`` is the word that determined the modality. ``confidence`` ranges from 0 to 1, and is
    lower for short misspelled words and for names whose words indicate different modalities.
    """
    labels = materialize(get_regimen_labels(logs, settings))
    is_unmatched = col("modality") == UNPRICED_MODALITY
    tokens = labels.select(
        "regimen", "modality", _tokenize("regimen").alias("words")
    ).selectExpr(
        "regimen", "modality", "size(words) AS length", "explode(words) AS word"
    )
    unmatched_tokens = tokens.where(is_unmatched).drop("modality")
    cooccurrences = (
        tokens.where(~is_unmatched)
        .groupBy("word", "modality")
        .agg(count("*").alias("names"))
    )
    keywords = materialize(
        _find_modality_keywords(labels.where(~is_unmatched), settings, synonyms)
    )
    # A non-keyword that occurs mostly in matched names is not a typo, so skip fuzzy matching for it.
    unmatched_rates = tokens.groupBy("word").agg(
        avg(is_unmatched.cast("int")).alias("unmatched")
    )
    query_words = (
        unmatched_rates.where("unmatched >= 0.5")
        .select("word")
        .union(keywords.select("word"))
        .distinct()
    )
    keyword_matches = unmatched_tokens.join(
        _fuzzy_match_keywords(materialize(query_words), keywords), "word"
    ).drop("word", "length")

    vote_share = col("votes") / F.sum("votes").over(Window.partitionBy("regimen"))
    candidates = (
        keyword_matches.unionByName(
            _infer_by_cooccurrence(unmatched_tokens, cooccurrences)
        )
        .groupBy("regimen", "modality")
        .agg(
            F.sum("weight").alias("votes"),
            F.max(struct("weight", "read_as")).alias("best"),
        )
        .withColumn("confidence", col("best.weight") * vote_share)
    )
    best_candidates = first_per_key(
        candidates, ["regimen"], ["confidence DESC", "modality"]
    )
    prices = [
        when(col("modality") == rule.modality, rule.value_usd)
        for rule in settings.rate_card
    ]
    price = coalesce(*prices, lit(0)).cast("long")
    return (
        labels.where(is_unmatched)
        .select("regimen", "orders")
        .join(best_candidates, "regimen", "left")
        .fillna({"modality": UNPRICED_MODALITY, "confidence": 0.0})
        .select(
            "regimen",
            "orders",
            "modality",
            "confidence",
            col("best.read_as").alias("evidence"),
            price.alias("estimated_price_usd"),
            (price * col("orders")).alias("estimated_value_usd"),
        )
    )
