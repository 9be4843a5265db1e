"""Check whether each denial was documented in a comment around the time it occurred."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, when

from casetally.functions.numbers import floor_to
from casetally.operators.timeline import Timeline, running_sum
from casetally.plans.cases import ORDER


def aggregate_comments_near_denials(
    denials: DataFrame, comments: DataFrame, tolerance_ms: int
) -> DataFrame:
    """For each denial, aggregate the order's comments within ``tolerance_ms`` milliseconds of it.

    ``denials`` has distinct pairs of order key and timestamp ``at``. ``comments`` has the order key,
    ``id``, ``at`` and ``is_denial``. The result adds ``documented``, true if any matching row is a
    denial comment, and ``comments``, the number of distinct matching ids.

    Joining on the order key would produce every denial-comment pair for a high-volume order.
    Instead, each comment is converted to the disjoint time intervals it covers, and one sweep-line
    pass per order counts the intervals that are open at each denial.
    """
    # Rows of one comment in the same time bucket have overlapping intervals, so they can be merged.
    denial_comment_time = when(col("is_denial"), col("at"))
    intervals = comments.groupBy(
        "id", *ORDER, floor_to("at", 2 * tolerance_ms).alias("slot")
    ).agg(
        (F.min("at") - tolerance_ms).alias("opens"),
        (F.max("at") + tolerance_ms + 1).alias("closes"),
        (F.min(denial_comment_time) - tolerance_ms).alias("denial_opens"),
        (F.max(denial_comment_time) + tolerance_ms + 1).alias("denial_closes"),
    )
    previous_end = lag("closes").over(Window.partitionBy("id", *ORDER).orderBy("slot"))
    boundaries = intervals.withColumn(
        "opens", greatest("opens", previous_end)
    ).selectExpr(
        *ORDER,
        "false AS is_denial",
        "stack(4, opens, 1, 0, closes, -1, 0, denial_opens, 0, 1, denial_closes, 0, -1)"
        " AS (at, any_step, denial_step)",
    )
    events = boundaries.where("at IS NOT NULL").unionByName(
        denials.selectExpr(
            *ORDER, "true AS is_denial", "at", "0 AS any_step", "0 AS denial_step"
        )
    )
    running_counts = Timeline.of(events, ORDER, ["at", "is_denial"]).add(
        comments=running_sum("any_step"), denial_spans=running_sum("denial_step")
    )
    return running_counts.rows.where("is_denial").selectExpr(
        *ORDER, "at", "denial_spans > 0 AS documented", "comments"
    )
