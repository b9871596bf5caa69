"""Column expressions for predicted classes, display labels and severity colours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.schema import HIGH_INCOME, LOW_INCOME, NO_VERSION, SHADOW_VERSION_PREFIX

DRIFT_GAUGE = "drift_score"
DIVERGENCE_GAUGE = "shadow_divergence_rate"

# Thresholds at which a dashboard gauge turns yellow or red.
YELLOW_THRESHOLD = 0.1
RED_THRESHOLDS = {DRIFT_GAUGE: 0.15, DIVERGENCE_GAUGE: 0.25}


def margin_to_probability(margin: Column) -> Column:
    """Convert a model's raw margin to the probability of high income with the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def predicted_class(proba: Column) -> Column:
    """Return 1 if the probability is above 0.5, otherwise 0."""
    return (proba > 0.5).cast("int")


def income_label(prediction: Column) -> Column:
    """Map a predicted class to its income label, preserving nulls."""
    return F.when(prediction == 1, HIGH_INCOME).when(prediction.isNotNull(), LOW_INCOME)


def format_version(version: Column) -> Column:
    """Format a version number as a string, using `none` for null."""
    return F.coalesce(version.cast("string"), F.lit(NO_VERSION))


def is_shadow() -> Column:
    """Return whether a logged inference was made by a challenger in shadow mode."""
    return F.col("model_version").startswith(SHADOW_VERSION_PREFIX)


def severity(value: Column, red_threshold: Column | float) -> Column:
    """Map a gauge value to green, yellow or red. Thresholds are inclusive lower bounds."""
    colour = F.when(value >= red_threshold, "red").when(
        value >= YELLOW_THRESHOLD, "yellow"
    )
    return colour.otherwise("green")
