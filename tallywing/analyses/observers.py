"""Observer reporting bias analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallywing.operators.tallies import WEIGHT, count_by_keys, total, filter_not_null
from tallywing.schema import UNIT_HABITAT


def observer_species_bias(observations: DataFrame) -> DataFrame:
    """Compare observed and expected detection counts for each observer and species.

    `expected` allocates the observer's detections in each park and habitat using the species
    proportions pooled across all observers there. All joins use pre-aggregated counts, so the
    work per observer is bounded by the number of species and parks, not by detection volume.
    """
    keys = ["observer", "aou_code", *UNIT_HABITAT]
    counts = count_by_keys(filter_not_null(observations, *keys), *keys)
    observed_counts = counts.groupBy("observer", "aou_code").agg(
        total().alias("observed")
    )
    observer_effort = counts.groupBy("observer", *UNIT_HABITAT).agg(
        total().alias("effort")
    )
    baseline_shares = count_by_keys(counts, "aou_code", *UNIT_HABITAT).withColumn(
        "share", col(WEIGHT) / F.sum(WEIGHT).over(Window.partitionBy(*UNIT_HABITAT))
    )
    return (
        observed_counts.join(observer_effort, "observer")
        .join(baseline_shares, ["aou_code", *UNIT_HABITAT])
        .groupBy("observer", "aou_code", "observed")
        .agg(F.sum(col("effort") * col("share")).alias("expected"))
        .withColumn("bias_ratio", col("observed") / col("expected"))
    )
