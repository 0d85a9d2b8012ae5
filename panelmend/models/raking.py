"""Weight respondents to represent the full registry by raking (iterative proportional fitting)."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, get, try_divide

from panelmend.functions.frames import typed_literal
from panelmend.operators.participation import build_participation_history
from panelmend.operators.skew import HotKeys
from panelmend.policy import DEFAULT_POLICY, Policy
from panelmend.session import materialize

# Up to this many zones, the counts are raked on the driver and the zone factors are broadcast.
MAX_LOCAL_ZONES = 100_000


def raked_weights(
    values: DataFrame,
    registry: DataFrame,
    year: int,
    iterations: int,
    policy: Policy = DEFAULT_POLICY,
    max_local_zones: int = MAX_LOCAL_ZONES,
) -> DataFrame:
    """Rake the respondents of ``year`` to the registry's marginal counts by zone and ``history``.

    ``history`` is the number of preceding years in which an entity submitted. Each weight is the
    product of a zone factor and a history factor, so the iterations only need per-zone counts.
    """
    histories = range(policy.lookback + 1)
    # Treat a null zone as its own group. Wrapping it in a struct makes the join key null-safe.
    entities = materialize(
        build_participation_history(
            values, registry, policy.window(year), policy
        ).selectExpr(
            "doncode",
            "struct(zone) AS area",
            f"size(array_remove(slice(submitted, 1, {policy.lookback}), false)) AS history",
            f"submitted[{policy.lookback}] AS responded",
        )
    )
    zones = materialize(
        entities.groupBy("area").agg(
            count("*").alias("members"),
            *[expr(f"count_if(history = {h}) AS members_{h}") for h in histories],
            *[
                expr(f"count_if(history = {h} AND responded) AS responses_{h}")
                for h in histories
            ],
        )
    )
    zone_count, *targets = zones.agg(
        count("*"), *[F.sum(f"members_{h}") for h in histories]
    ).first()
    fits_on_driver = zone_count <= max_local_zones
    step = (_build_local_step if fits_on_driver else _build_distributed_step)(
        zones, histories
    )
    prev_factors = factors = np.ones(len(histories))
    for _ in range(iterations):
        prev_factors = factors
        factors = _safe_divide(np.array(targets, float), step(factors))

    respondents = entities.where("responded")
    zone_factors = zones.select("area", _zone_factor(prev_factors).alias("zone_factor"))
    if fits_on_driver:
        weighted = respondents.join(broadcast(zone_factors), "area")
    else:
        hot_keys = HotKeys.find(respondents, ["area"])
        weighted = hot_keys.join(
            respondents, zone_factors, "inner", spread_by="doncode"
        )
    history_factor = get(typed_literal(factors.tolist(), "array<double>"), "history")
    return weighted.select(
        "doncode",
        "area.zone",
        "history",
        (col("zone_factor") * history_factor).alias("weight"),
    )


# A raking step takes the history factors, scales each zone to its member count, and returns the
# sum of the respondents' zone factors for each history value.
_RakingStep = Callable[[np.ndarray], np.ndarray]


def _build_local_step(zones: DataFrame, histories: range) -> _RakingStep:
    rows = zones.select("members", *[f"responses_{h}" for h in histories]).collect()
    counts = np.array(sorted(rows), float).reshape(-1, len(histories) + 1)
    members, responses = counts[:, 0], counts[:, 1:]
    return lambda factors: _safe_divide(members, responses @ factors) @ responses


def _build_distributed_step(zones: DataFrame, histories: range) -> _RakingStep:
    def step(factors: np.ndarray) -> np.ndarray:
        sums = [F.sum(col(f"responses_{h}") * _zone_factor(factors)) for h in histories]
        return np.nan_to_num(np.array(zones.agg(*sums).first(), float))

    return step


def _zone_factor(factors: np.ndarray) -> Column:
    weighted_count = sum(
        col(f"responses_{h}") * factor for h, factor in enumerate(factors.tolist())
    )
    return try_divide("members", weighted_count)


def _safe_divide(targets: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return ``targets / sums``, with 0 for groups that have no respondents."""
    return np.divide(targets, sums, out=np.zeros_like(sums), where=sums > 0)
