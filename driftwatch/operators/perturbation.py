"""Controlled perturbations of a dataset, used to test the drift monitor's sensitivity."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.draws import draw, standard_normal
from driftwatch.functions.literals import array_literal
from driftwatch.operators.cleaning import clamp
from driftwatch.operators.profiling import compute_summary_stats
from driftwatch.operators.sampling import (
    Sizes,
    to_exact_fraction,
    quota_sample_condition,
)
from driftwatch.schema import MONITORED_NUMERIC, CATEGORICAL_FEATURES
from driftwatch.session import collect_bounded

# Values of each categorical feature that are uncommon in the training data.
ATYPICAL_VALUES = {
    "workclass": ("Self-emp-inc", "Federal-gov", "Self-emp-not-inc"),
    "education": ("Doctorate", "Prof-school", "Masters"),
    "marital_status": ("Divorced", "Separated", "Widowed"),
    "occupation": ("Farming-fishing", "Handlers-cleaners", "Other-service"),
    "relationship": ("Wife", "Other-relative", "Unmarried"),
    "race": ("Black", "Asian-Pac-Islander", "Amer-Indian-Eskimo"),
    "sex": ("Female",),
    "native_country": ("Mexico", "Philippines", "Germany"),
}


def perturb(
    df: DataFrame,
    row_id: str,
    noise_factors: Sequence[float],
    seed: int,
    numeric: Sequence[str] = MONITORED_NUMERIC,
    text: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """A changed copy of the table for each `noise_factor` between 0 and 1, all from one scan.

    Each numeric feature gains normal noise with that share of its own mean and standard deviation,
    and stays a valid integer. In exactly that share of the rows, rounded down and marked
    `replaced`, every text feature takes one of its atypical values.
    """
    if not all(0 <= factor <= 1 for factor in noise_factors):
        raise ValueError(
            f"noise factors must lie between 0 and 1, not {list(noise_factors)}"
        )
    noise_cols = _unscaled_noise(df, row_id, seed, numeric) if numeric else {}
    factor = F.col("noise_factor")
    exploded_df = df.withColumns(noise_cols).withColumn(
        "noise_factor", F.explode(array_literal(sorted(set(noise_factors)), "double"))
    )
    perturbed_cols = {
        name: clamp(F.col(name) + factor * F.col(f"{name}_noise"), name).cast("int")
        for name in numeric
    }
    if text:
        should_replace = quota_sample_condition(
            exploded_df, draw(row_id, seed, "replace"), factor, _replacement_quotas
        )
        exploded_df = exploded_df.withColumn("replaced", should_replace)
        perturbed_cols |= {
            name: F.when(
                F.col("replaced"), _sample_atypical_value(name, row_id, seed)
            ).otherwise(F.col(name))
            for name in text
        }
    return exploded_df.withColumns(perturbed_cols).drop(*noise_cols)


def _unscaled_noise(
    df: DataFrame, row_id: str, seed: int, features: Sequence[str]
) -> dict[str, Column]:
    """Build each feature's noise column for a noise factor of 1."""
    noise_cols = {}
    for stats in collect_bounded(
        compute_summary_stats(df, features), len(features), "features"
    ):
        # Round for reproducibility: the low bits of a floating-point sum depend on partitioning.
        mean, stddev = (
            float(f"{x or 0:.10g}") for x in (stats.mean_value, stats.std_value)
        )
        normal = standard_normal(row_id, seed, stats.feature)
        noise_cols[f"{stats.feature}_noise"] = mean + stddev * normal
    return noise_cols


def _replacement_quotas(sizes: Sizes) -> Sizes:
    return {
        factor: math.floor(to_exact_fraction(factor) * size)
        for factor, size in sizes.items()
    }


def _sample_atypical_value(feature: str, row_id: str, seed: int) -> Column:
    values = ATYPICAL_VALUES[feature]
    return array_literal(values, "string")[
        F.pmod(draw(row_id, seed, feature), F.lit(len(values)))
    ]
