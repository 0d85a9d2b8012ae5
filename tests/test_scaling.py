"""Tests that skew handling preserves results and that core query plans do not regress."""

import random
import re
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, last, spark_partition_id

from panelmend.operators.medians import summarize_with_median
from panelmend.operators.skew import HOT_ROWS_SETTING, HotKeys
from panelmend.plans import previews, releases
from panelmend.reports.quality import validate_saves
from panelmend.session import new_scratch_path
from panelmend.sources import replies
from panelmend.sources.tables import CATALOG, REGISTRY, REPLIES, VALUES, Inputs
from tests.helpers import collect_rows, settings

NUM_ROWS = 90_000

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on key 0 and long runs of null ``value``."""
    return spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key",
        "id",
        "IF(id % 40000 < 900, id, NULL) AS value",
    )


def get_max_partition_size(df):
    sizes_df = df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*")))
    return max(size for _, size, _ in sizes_df.collect())


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_only_frequent_keys_are_detected_as_hot(skewed):
    assert len(HotKeys.find(skewed, ["key"]).hashes) == 1
    assert not HotKeys.find(skewed, ["id"]).hashes


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_is_balanced_and_matches_plain_join(spark, skewed, how):
    labels_df = spark.range(900).selectExpr("id AS key", "id * 2 AS label")
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = HotKeys.find(skewed, ["key"]).join(
            skewed, labels_df, how, spread_by="id"
        )
        assert collect_rows(joined_df) == collect_rows(
            skewed.join(labels_df, "key", how)
        )
        assert get_max_partition_size(joined_df) < NUM_ROWS / 4


def test_skew_aware_windows_are_balanced_and_match_plain_windows(spark, skewed):
    value = col("value")
    preceding_window = Window.partitionBy("key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "key",
        "id",
        last(value, True).over(preceding_window.orderBy("id")),
        last(value, True).over(preceding_window.orderBy(desc("id"))),
        count(value).over(Window.partitionBy("key").orderBy("id")),
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        actual_df = (
            HotKeys.find(skewed, ["key"])
            .in_order(skewed, ["id"])
            .with_previous("before", value)
            .with_next("after", value)
            .with_position("seen", counted=value.isNotNull())
            .result()
        )
        assert collect_rows(
            actual_df, "key", "id", "before", "after", "seen"
        ) == collect_rows(expected_df)
        assert get_max_partition_size(actual_df) < NUM_ROWS / 4


def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.random() for _ in range(size)]
        for size in (1, 2, 3, 4, 30_000, 30_001)
    }
    groups[0] = [0.0] * 10_000 + [1.0] * 10_000
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "key int, value double")
    medians_df = summarize_with_median(df, ["key"], "value", "median")
    assert dict(collect_rows(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_prepare_release_uses_two_shuffles_and_no_join(spark, sample_dir, capsys):
    plan = get_query_plan(releases.prepare_release(spark, sample_dir), capsys)
    assert plan.count("- Exchange") == 2
    for forbidden in ("Join", "Cartesian", "Window", "Python", "saved_at"):
        assert forbidden not in plan
    assert "GreaterThanOrEqual(kpi_year,2020)" in plan
    assert "partial_min_by" in plan


@pytest.mark.parametrize(
    ("job", "sparse_inputs"),
    [
        (releases.release_wide, 2),
        (previews.diff_published, 3),
        (previews.change_report, 4),
    ],
)
def test_dense_cells_are_never_shuffled(spark, sample_dir, capsys, job, sparse_inputs):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = get_query_plan(job(spark, sample_dir), capsys)
    assert plan.count("- Exchange") == sparse_inputs + 1 and "Join" not in plan
    assert plan.rindex("- Generate") < plan.index("- Exchange")


def test_single_measure_pushes_down_history_filter_on_three_codes(
    spark, sample_dir, capsys
):
    plan = get_query_plan(previews.material_changes(spark, sample_dir), capsys)
    code_filter = (
        "In(kpi_code, [KPI_ClimateHeat_CPD,KPI_NSGS_WasSubmitted,KPI_WasSubmitted])"
    )
    [pushed_filters] = [
        line for line in plan.splitlines() if f"Or({code_filter},And(" in line
    ]
    assert "EqualTo(kpi_year,2023)))" in pushed_filters


def test_validate_saves_shuffles_saves_once(spark, sample_dir, capsys):
    inputs = Inputs(spark, sample_dir)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF | {HOT_ROWS_SETTING: "100"}):
        validated_df = validate_saves(
            *map(inputs.read, (VALUES, REGISTRY, CATALOG)), inputs.indicators()
        )
        # One shuffle for the saves and one for the registry.
        assert get_query_plan(validated_df, capsys).count("- Exchange") == 2


def test_response_body_is_parsed_once_and_is_not_a_shuffle_key(
    spark, sample_dir, capsys
):
    raw_df = Inputs(spark, sample_dir).read(REPLIES)
    plan = get_query_plan(
        replies.parse_replies(replies.deduplicate_replies(raw_df)), capsys
    )
    assert plan.count("from_json") == 1 and not re.search(
        r"hashpartitioning\(.*body", plan
    )
    assert "from_json" not in get_query_plan(
        replies.explode_observations(replies.deduplicate_and_parse(raw_df)), capsys
    )


@pytest.mark.parametrize(
    "job", [previews.top_imputed_contributors, previews.review_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys, job):
    assert (
        get_query_plan(job(spark, sample_dir), capsys).count("- WindowGroupLimit") == 2
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "work")
