"""Analyze the log of attempts to publish cells.

A single run or cell can have arbitrarily many attempts, so no group is scanned in a single task.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    struct,
    timestamp_micros,
    unix_micros,
)

from panelmend.functions.codes import CELL_KEY
from panelmend.functions.times import MICROS_PER_SECOND, micros_between, period_start
from panelmend.operators.skew import HotKeys

ATTEMPT_ORDER = ["posted_at", "attempt_id"]


def is_accepted() -> Column:
    """Return whether ``status`` is exactly 200. No response and other 2xx codes are failures."""
    return col("status").eqNullSafe(HTTPStatus.OK.value)


def get_latest_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return the timestamp, ID and ``columns`` of the latest attempt for each cell."""
    latest = F.max(struct(*ATTEMPT_ORDER, *columns)).alias("last")
    return attempts.groupBy(*CELL_KEY).agg(latest).select(*CELL_KEY, "last.*")


def get_latest_accepted(attempts: DataFrame) -> DataFrame:
    """Return the latest accepted value and source for each cell with an accepted attempt."""
    return get_latest_attempts(attempts.where(is_accepted()), "value", "source")


def get_runs_started_between(
    attempts: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the ``run_id`` of each run whose first attempt of any status is in [start, end)."""
    runs = attempts.groupBy("run_id").agg(F.min("posted_at").alias("begun_at"))
    return runs.where((col("begun_at") >= start) & (col("begun_at") < end)).select(
        "run_id"
    )


def failures(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return distinct failed attempts with ``columns`` and whether the cell later ``recovered``."""
    failed = attempts.where(~is_accepted()).select(*CELL_KEY, *ATTEMPT_ORDER, *columns)
    sort_key = struct(*ATTEMPT_ORDER)
    successes = get_latest_attempts(attempts.where(is_accepted())).select(
        *CELL_KEY, sort_key.alias("last_success")
    )
    return (
        HotKeys.find(failed, CELL_KEY)
        .join(failed.distinct(), successes, "left", spread_by="attempt_id")
        .withColumn("recovered", (col("last_success") > sort_key).eqNullSafe(True))
        .drop("last_success")
    )


def get_failing_cells(attempts: DataFrame) -> DataFrame:
    """Return cells whose latest attempt failed, with the value to retry and when failures began."""
    latest = F.max(struct(*ATTEMPT_ORDER, "value", "source", "status"))
    return (
        failures(attempts, "value", "source", "status")
        .where("NOT recovered")
        .groupBy(*CELL_KEY)
        .agg(
            latest["value"].alias("value"),
            latest["source"].alias("source"),
            latest["status"].alias("last_status"),
            count("*").alias("failures"),
            F.min("posted_at").alias("failing_since"),
        )
    )


def summarize_runs(attempts: DataFrame, seconds_per_cell: float) -> DataFrame:
    """Summarize each run's time range, size, failures, longest outage and rate limit violations."""
    events = attempts.select(
        "run_id", *ATTEMPT_ORDER, "doncode", is_accepted().alias("accepted")
    )
    ordered = (
        HotKeys.find(attempts, ["run_id"])
        .in_order(events.distinct(), ATTEMPT_ORDER)
        .with_previous("previous_at", col("posted_at"))
        .with_position("position")
        .with_previous("last_success", expr("IF(accepted, position, NULL)"))
        .result()
    )
    too_fast = (
        micros_between("previous_at", "posted_at")
        < seconds_per_cell * MICROS_PER_SECOND
    )
    return ordered.groupBy("run_id").agg(
        F.min("posted_at").alias("started_at"),
        F.max("posted_at").alias("ended_at"),
        count("*").alias("attempts"),
        expr("count_if(NOT accepted) AS failures"),
        count_distinct("doncode").alias("entities"),
        count_if(too_fast).alias("too_fast"),
        expr(
            "max(IF(accepted, 0, position - coalesce(last_success, 0))) AS longest_outage"
        ),
    )


def posts_after_saves(
    saves: DataFrame, posts: DataFrame, within_micros: int
) -> DataFrame:
    """Join each save to the posts of the same cell made at most ``within_micros`` later.

    Timestamps are bucketed into periods of that length and the period is part of the join key, so
    a save is compared only with posts in its own period and the next, not every post of its cell.
    """
    keys = [*CELL_KEY, "period"]
    saves = saves.withColumn("period", period_start("saved_at", within_micros))
    earliest_save = timestamp_micros(unix_micros("posted_at") - within_micros)
    periods = array(
        *[period_start(time, within_micros) for time in (earliest_save, "posted_at")]
    )
    posts = posts.withColumn("period", explode(periods))
    # Either side of the join can be skewed, so salt whichever side has the hot key.
    save_hot_keys = HotKeys.find(saves, keys)
    post_hot_keys = HotKeys.find(posts, keys)
    is_hot = post_hot_keys.is_hot()
    pairs = save_hot_keys.join(
        saves, posts.where(~is_hot), "inner", spread_by="seq"
    ).unionByName(
        post_hot_keys.join(
            posts.where(is_hot), saves.where(is_hot), "inner", spread_by="attempt_id"
        )
    )
    lag = micros_between("saved_at", "posted_at")
    return pairs.where(lag.between(0, within_micros)).select(
        "seq",
        "attempt_id",
        *CELL_KEY,
        floor(lag / MICROS_PER_SECOND).alias("lag_seconds")
    )
