"""Estimate each observer's reporting bias, controlling for plot effects.

A survey's log count is modelled as the overall mean plus a plot effect plus an observer effect,
with a ridge penalty on all effects. The numbers of plots and observers both grow with the data,
so effects stay in DataFrames and the solver uses joins instead of collecting them to the driver.

Given the observer effects b, each plot's optimal effect has a closed form. Substituting it leaves
a linear system S b = c over the observers alone, which is solved by the conjugate gradient
method with a diagonal preconditioner (Hestenes and Stiefel, 1952).
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit

from tallywing.analyses.surveys import aggregate_by_survey
from tallywing.storage import Scratch, materialize

log = logging.getLogger(__name__)

PENALTY = 10.0

# Maximum absolute error of any observer effect; 0.0005 corresponds to 0.05% of its factor.
TOLERANCE = 5e-4

MAX_STEPS = 500


def estimate_observer_effects(
    observations: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each observer's number of `surveys`, `raw_factor` (counts relative to the overall
    mean) and `adjusted_factor` (counts relative to other observers at the same plots).
    """
    with Scratch(observations.sparkSession) as scratch:
        visits = scratch.store(
            aggregate_by_survey(observations)
            .groupBy("plot_name", "observer")
            .agg(count("*").alias("n"), F.sum(F.log("detections")).alias("log_sum"))
        )
        solution = _solve(_LinearSystem(visits, penalty, scratch), tolerance, scratch)
        factor = exp("effect").alias("adjusted_factor")
        return materialize(solution.select("observer", "surveys", "raw_factor", factor))


@dataclass(frozen=True)
class _LinearSystem:
    """The system S b = c, defined by `visits`, which has the survey count `n` per observer and plot.

    Both sides of every join with `visits` are materialized, so Spark knows their sizes and can
    either broadcast the smaller side or split partitions skewed by a plot with many observers.
    """

    visits: DataFrame
    penalty: float
    scratch: Scratch

    def initial_state(self) -> DataFrame:
        """Return per-observer state: the initial `residual` c and S's `diagonal` and `row_sum`."""
        mean = self.visits.agg(F.sum("log_sum") / F.sum("n")).first()[0] or 0.0
        n = col("n")
        deviation = col("log_sum") - col("n") * mean
        plots = self.visits.groupBy("plot_name").agg(
            (F.sum(n) + self.penalty).alias("plot_weight"),
            F.sum(deviation).alias("plot_excess"),
        )
        share = n / col("plot_weight")
        observers = self._by_observer(plots).agg(
            F.sum(n).alias("surveys"),
            exp(F.sum(deviation) / F.sum(n)).alias("raw_factor"),
            (self.penalty + F.sum(n * (1 - share))).alias("diagonal"),
            (self.penalty * (1 + F.sum(share))).alias("row_sum"),
            F.sum(deviation - share * col("plot_excess")).alias("residual"),
        )
        initial_cols = {
            "effect": lit(0.0),
            "direction": col("residual") / col("diagonal"),
        }
        return self.scratch.store(observers.withColumns(initial_cols))

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add `image`, the product of S and `direction`, aggregating by plot and then by observer."""
        n, direction = col("n"), col("direction")
        plots = (
            self.visits.join(state.select("observer", "direction"), "observer")
            .groupBy("plot_name")
            .agg((F.sum(n * direction) / (F.sum(n) + self.penalty)).alias("shift"))
        )
        corrections = self._by_observer(plots).agg(
            F.sum(n * col("shift")).alias("absorbed")
        )
        matvec = (col("surveys") + self.penalty) * direction - col("absorbed")
        return (
            state.join(corrections, "observer")
            .withColumn("image", matvec)
            .drop("absorbed")
        )

    def _by_observer(self, plots: DataFrame) -> GroupedData:
        return self.visits.join(self.scratch.store(plots), "plot_name").groupBy(
            "observer"
        )


def _step_metrics() -> list[Column]:
    residual = col("residual")
    matvec = col("image")
    diagonal = col("diagonal")
    return [
        # S has no positive off-diagonal entries, so this bounds the error of every effect.
        coalesce(F.max(F.abs(residual) / col("row_sum")), lit(0.0)).alias(
            "error_bound"
        ),
        F.sum(col("direction") * matvec).alias("curvature"),
        F.sum(residual * residual / diagonal).alias("residual_norm"),
        F.sum(residual * matvec / diagonal).alias("overlap"),
        F.sum(matvec * matvec / diagonal).alias("image_norm"),
    ]


def _solve(system: _LinearSystem, tolerance: float, scratch: Scratch) -> DataFrame:
    """Iterate until the error bound is within `tolerance`, collecting metrics during each write."""
    state = system.initial_state()
    for step in range(MAX_STEPS):
        observation = Observation()
        state = scratch.store(
            system.with_image(state).observe(observation, *_step_metrics())
        )
        metrics = observation.get
        if metrics["error_bound"] <= tolerance:
            log.info(
                "observer effects are within %.1e after %d steps",
                metrics["error_bound"],
                step,
            )
            return state
        step_size = metrics["residual_norm"] / metrics["curvature"]
        norm_reduction = step_size * (
            2 * metrics["overlap"] - step_size * metrics["image_norm"]
        )
        beta = 1 - norm_reduction / metrics["residual_norm"]
        residual = col("residual") - step_size * col("image")
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * col("direction"),
                "residual": residual,
                "direction": residual / col("diagonal") + beta * col("direction"),
            }
        )
    raise RuntimeError(f"Observer effects did not converge in {MAX_STEPS} steps.")
