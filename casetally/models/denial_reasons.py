"""Extract payer denial reasons from free-text denial comments.

Comments are short and contain boilerplate such as "will follow up" that appears in every comment
type, so the vocabulary is limited to words that are much more frequent in denial comments than in
others. Words for the same reason occur close together and words for different reasons do not, so
each reason is a community in the word co-occurrence graph. The data determines the number of reasons.

The vocabulary, edges and reasons are all DataFrames, so their size is not limited.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    split,
    struct,
)

from casetally.functions.numbers import sums
from casetally.functions.text import words
from casetally.operators.communities import detect_communities
from casetally.operators.timeline import Timeline, row_number
from casetally.operators.versions import first_per_key, version
from casetally.plans.cases import (
    CHILD_KEY,
    ORDER,
    get_current_comments,
    current_orders,
    with_outcome,
)
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import broadcast_if_small, materialize

WORD_PATTERN = r"\p{L}{3,}"
MIN_WORD_COMMENTS = 3
MIN_WORD_LIFT = 2.0
# Number of following words each word is linked to. Keeps the edge count linear in comment length.
NEIGHBOURS = 3
# Minimum co-occurrence lift (observed / expected by chance) to cluster words into one reason.
MIN_ATTRACTION = 1.5
KEYWORDS_SHOWN = 6

NO_REASON, NO_KEYWORDS = 0, "(no reason given)"


def build_denial_vocabulary(comments: DataFrame) -> DataFrame:
    """Return each ``word`` overrepresented in denial comments, with its count as ``denials``."""
    is_denial = col("is_denial_comment")
    count_exprs = [
        count_if(is_denial).alias("denials"),
        count_if(~is_denial).alias("others"),
    ]
    denial_count, other_count = (
        max(count, 1) for count in comments.agg(*count_exprs).first()
    )
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return (
        comments.select(is_denial, explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
        .where(~array_contains(stop_words, col("word")))
        .where(col("denials") >= MIN_WORD_COMMENTS)
        .where(
            col("denials") / denial_count >= col("others") / other_count * MIN_WORD_LIFT
        )
        .select("word", "denials")
    )


def cluster_words(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each vocabulary word's cluster as ``group``. Isolated words form singleton clusters."""
    comment_window = Window.partitionBy(CHILD_KEY).orderBy("place")
    next_words = (
        lead("word", offset + 1).over(comment_window) for offset in range(NEIGHBOURS)
    )
    edges = tokens.select("word", array(*next_words).alias("following")).selectExpr(
        "word AS a", "explode(array_compact(following)) AS b", "1 AS weight"
    )
    clusters = detect_communities(edges, MIN_ATTRACTION).toDF("word", "group")
    return vocabulary.join(clusters, "word", "left").withColumn(
        "group", coalesce("group", "word")
    )


def describe_reasons(clusters: DataFrame) -> DataFrame:
    """Return each ``group`` with its top keywords and a ``reason_id`` (1 is the most frequent)."""
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(desc("denials"), "word")
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    reasons = (
        clusters.withColumn("rank", rank)
        .where(col("rank") <= KEYWORDS_SHOWN)
        .groupBy("group", lit(0).alias("all"))
        .agg(
            array_join(ranked_words, ", ").alias("keywords"),
            (-F.max("denials")).alias("rarity"),
        )
    )
    numbered = Timeline.of(reasons, ["all"], ["rarity", "keywords"]).add(
        number=row_number()
    )
    return numbered.rows.selectExpr("group", "INT(number) AS reason_id", "keywords")


def denial_reasons(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per reason with its keywords, comment count, denied orders and denied value.

    Each comment is assigned a reason by plurality vote of its words. To avoid double counting, an
    order's value is attributed to its latest comment that has a reason. Reason 0 covers the
    remainder, so the values sum to the total denied value.
    """
    comments = materialize(
        get_current_comments(logs, settings).select(
            "id",
            *ORDER,
            "is_denial_comment",
            version().alias("version"),
            words("comment_text", WORD_PATTERN).alias("words"),
        )
    )
    denial_comments = comments.where("is_denial_comment")
    vocabulary = broadcast_if_small(build_denial_vocabulary(comments))
    tokens = denial_comments.select(
        *CHILD_KEY, posexplode("words").alias("place", "word")
    )
    clusters = broadcast_if_small(
        cluster_words(tokens.join(vocabulary, "word", "left_semi"), vocabulary)
    )

    votes = tokens.join(clusters, "word").groupBy(*CHILD_KEY, "group").count()
    comment_reasons = first_per_key(votes, CHILD_KEY, ["count DESC", "`group`"])
    labelled_comments = denial_comments.join(comment_reasons, CHILD_KEY, "left")
    order_reasons = (
        labelled_comments.where(isnotnull("group"))
        .groupBy(ORDER)
        .agg(max_by("group", "version").alias("group"))
    )
    orders = with_outcome(current_orders(logs, settings), logs, settings)
    denied_values = (
        settings.with_price(orders.where("outcome = 'denial'"))
        .join(order_reasons.hint("merge"), ORDER, "left")
        .selectExpr("`group`", "1 AS denied_orders", "price_usd AS denial_value_usd")
    )
    metric_cols = ("comments", "denied_orders", "denial_value_usd")
    return (
        labelled_comments.select("group", lit(1).alias("comments"))
        .unionByName(denied_values, allowMissingColumns=True)
        .fillna(0)
        .groupBy("group")
        .agg(*sums(*metric_cols))
        .join(describe_reasons(clusters), "group", "left")
        .fillna({"reason_id": NO_REASON, "keywords": NO_KEYWORDS})
        .select("reason_id", "keywords", *metric_cols)
    )
