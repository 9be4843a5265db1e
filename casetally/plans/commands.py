"""Parse operators' sync commands and expand them into report dates.

=========================  ===============================================================
(no arguments)             the latest weekday before today
``DATE``                   that date, even on a weekend
``rolling [DAYS]``         the weekdays among the last DAYS calendar days, today included
``backfill START [END]``   the weekdays from START to END, which defaults to START
=========================  ===============================================================

Arguments are matched exactly, dates are ``YYYY-MM-DD``, and extra arguments are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode_outer,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    when,
)

from casetally.functions.cells import parse_integer, parse_iso_date
from casetally.functions.dates import (
    local_date,
    month_label,
    prior_weekday,
    rolling_start,
    weekdays_between,
)
from casetally.settings import DEFAULT_SETTINGS, Settings

_CHUNK_DAYS = 31


def with_date_range(
    requests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each request's ``mode`` and its date range, ``first_date`` to ``last_date``.

    ``rejection`` holds the error message if the range cannot be parsed.
    """
    num_args = size("args")
    command, second_arg, third_arg = (get("args", index) for index in range(3))
    today = local_date("requested_at", settings.time_zone)

    single_date = when(num_args == 0, prior_weekday(today)).otherwise(
        parse_iso_date(command)
    )
    rolling_days = when(
        (num_args < 2) | (second_arg == ""), settings.rolling_days
    ).otherwise(parse_integer(second_arg, max_digits=4).cast("int"))
    end_arg = when(num_args < 3, second_arg).otherwise(third_arg)

    is_rolling = command == "rolling"
    is_backfill = command == "backfill"
    parsed_requests = requests.withColumns(
        {
            "mode": when(is_rolling | is_backfill, command).otherwise("single"),
            "first_date": when(is_rolling, rolling_start(today, rolling_days))
            .when(is_backfill, parse_iso_date(second_arg))
            .otherwise(single_date),
            "last_date": when(is_rolling, today)
            .when(is_backfill, parse_iso_date(end_arg))
            .otherwise(single_date),
        }
    )
    return parsed_requests.withColumn(
        "rejection",
        when(isnotnull("first_date") & isnotnull("last_date"), None)
        .when(is_rolling, "the number of days must be one to four digits")
        .when(is_backfill & (num_args < 2), "backfill needs a start date")
        .when(is_backfill, "start and end must be real dates written YYYY-MM-DD")
        .otherwise("expected rolling, backfill or a real date written YYYY-MM-DD"),
    )


def explode_request_dates(
    requests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per request and report date, with ``state`` set to ``ok``.

    A request with no dates keeps one row with a null date, as ``rejected`` or ``empty``. Ranges are
    chunked and repartitioned before exploding, as a mistyped year can produce millions of dates.
    """
    first_date = col("first_date")
    last_date = col("last_date")
    chunk_start = date_add(first_date, col("offset"))
    offsets = when(
        first_date <= last_date,
        sequence(lit(0), datediff(last_date, first_date), lit(_CHUNK_DAYS)),
    )
    dates = when(col("mode") == "single", array(first_date)).otherwise(
        weekdays_between(
            chunk_start, least(date_add(chunk_start, _CHUNK_DAYS - 1), last_date)
        )
    )
    state = (
        when(isnotnull("rejection"), "rejected")
        .when(isnull("report_date"), "empty")
        .otherwise("ok")
    )
    tab_name = month_label("report_date", settings.column("tab_suffix"))
    return (
        with_date_range(requests, settings)
        .withColumn("offset", explode_outer(offsets))
        .repartition("org_id", "offset")
        .withColumn("report_date", explode_outer(dates))
        .where("report_date IS NOT NULL OR coalesce(offset, 0) = 0")
        .drop("offset")
        .withColumns({"state": state, "month_label": tab_name})
    )
