"""Peer group clustering, and nearest-neighbour donor imputation for gaps with no history."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from panelmend.functions.codes import SERIES_KEY
from panelmend.functions.figures import clipped_log1p
from panelmend.functions.series import (
    count_non_null,
    history,
    last_non_null,
    loaded_numbers,
    mean_non_null,
)
from panelmend.operators.cells import resolve_series
from panelmend.operators.impute import get_gap_reason
from panelmend.operators.panel import Panel, normalize_registry, spread
from panelmend.operators.skew import HotKeys
from panelmend.policy import DEFAULT_POLICY, Policy
from panelmend.session import materialize

# Convergence tolerance on the log scale. Smaller centroid shifts rarely change cluster assignments.
_CENTROID_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def cluster_peers(
    values: DataFrame,
    registry: DataFrame,
    years: range,
    num_clusters: int,
    seed: int,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster entities with k-means on the log of their mean governance and finance values.

    An entity missing any of those measures has ``complete`` set to false and no peer group.
    """
    codes = [*policy.governance_codes, *policy.finance_codes]
    features = [F.max(when(col("kpi_code") == code, col("size"))) for code in codes]
    profiles = (
        resolve_series(values, codes, years)
        .withColumn("size", clipped_log1p(mean_non_null(loaded_numbers(years))))
        .groupBy("doncode")
        .agg(when(count("size") == len(codes), array(*features)).alias("profile"))
    )
    entities = materialize(
        normalize_registry(registry).select("doncode").join(profiles, "doncode", "left")
    )
    clustered = _assign_clusters(
        entities.where("profile IS NOT NULL"), num_clusters, seed
    )
    dims = range(len(codes))
    centroids = clustered.groupBy("peer_group").agg(
        array(*[expr(f"avg(profile[{dim}])") for dim in dims]).alias("centre")
    )
    squared_distance = " + ".join(
        f"pow(profile[{dim}] - centre[{dim}], 2)" for dim in dims
    )
    # Safe to broadcast: there are at most ``num_clusters`` centroids.
    return (
        clustered.join(broadcast(centroids), "peer_group")
        .unionByName(entities.where("profile IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "doncode",
            "profile IS NOT NULL AS complete",
            "peer_group",
            f"sqrt({squared_distance}) AS distance",
        )
    )


def find_nearest_donors(panel: Panel, year: int) -> DataFrame:
    """Match each eligible gap with no history to the closest-sized reporting entity in its zone.

    Recipients and donors are partitioned by zone and measure and sorted by size. Each recipient is
    compared only with the previous and next donor, which avoids joining it to every candidate.
    """
    partition_keys = ["zone", "kpi_code"]
    cells = materialize(_select_recipients_and_donors(panel.registered(), year))
    matchable = cells.where("zone IS NOT NULL AND size IS NOT NULL")
    # Deduplicate donors by size, since the lowest doncode always wins the tie. The remaining donor
    # sorts before recipients of the same size.
    donors = (
        matchable.where("number IS NOT NULL")
        .groupBy(*partition_keys, "size")
        .agg(F.min(struct("size", "doncode", "number")).alias("offer"))
    )
    combined = (
        matchable.where("number IS NULL")
        .unionByName(donors, allowMissingColumns=True)
        .select(
            *partition_keys,
            "doncode",
            "size",
            "offer",
            struct("size", "doncode").alias("place"),
        )
    )
    nearest = (
        HotKeys.find(matchable, partition_keys)
        .in_order(combined, ["place"])
        .with_previous("below", col("offer"))
        .with_next("above", col("offer"))
        .where("offer IS NULL")
        .result()
        .select(
            *SERIES_KEY,
            least(_donor_candidate("below"), _donor_candidate("above")).alias("best"),
        )
    )
    unmatchable = cells.where(
        "number IS NULL AND (zone IS NULL OR size IS NULL)"
    ).select(SERIES_KEY)
    return nearest.unionByName(unmatchable, allowMissingColumns=True).selectExpr(
        *SERIES_KEY, "best.doncode AS donor", "best.distance", "best.number AS proposed"
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", lit(0))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=_CENTROID_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="peer_group",
    )
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    return kmeans.fit(points).transform(points)


def _select_recipients_and_donors(panel: Panel, year: int) -> DataFrame:
    policy = panel.policy
    size_idx = panel.indicators.measures.index(policy.size_code)
    with_size = (
        panel.rows([year])
        .withColumn("series", col("entries")[size_idx]["series"])
        .withColumn("size", last_non_null(loaded_numbers(policy.window(year))))
    )
    needs_donor = get_gap_reason().isNotNull() & (
        count_non_null(history(policy.lookback)) == 0
    )
    cells = spread(with_size.drop("series")).where(isnotnull("number") | needs_donor)
    return cells.select(*SERIES_KEY, "zone", "size", "number")


def _donor_candidate(donor_col: str) -> Column:
    """Build a struct for a neighbouring donor that sorts by size distance, then ``doncode``."""
    return expr(
        f"""IF({donor_col} IS NULL, NULL,
               struct(abs({donor_col}.size - size) AS distance, {donor_col}.doncode, {donor_col}.number))"""
    )
