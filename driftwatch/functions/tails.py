"""Tail probabilities of test statistics, as native expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

P_VALUE_EPSILON = 1e-9

_ERFC_TERMS = 80
_KOLMOGOROV_TERMS = 8


def zero_negligible_p_value(p_value: Column) -> Column:
    """The p-value as reports give it: 0 when it is negligible."""
    return F.when(p_value < P_VALUE_EPSILON, 0.0).otherwise(p_value)


def normal_two_sided_p_value(z: Column) -> Column:
    """The chance that a standard normal number lies further from 0 than `z`."""
    return _erfc(F.abs(z) / math.sqrt(2))


def kolmogorov_tail(scaled: Column) -> Column:
    """The upper tail of the Kolmogorov distribution.

    Its alternating series converges slowly near 0, so there the dual theta series takes over.
    """
    terms = _descending_sequence(_KOLMOGOROV_TERMS)
    zero = F.lit(0.0)
    square = scaled * scaled
    alternating = F.aggregate(
        terms, zero, lambda rest, k: F.exp(-2 * k * k * square) - rest
    )
    dual = F.aggregate(
        terms,
        zero,
        lambda rest, k: rest + F.exp(-(((2 * k - 1) * math.pi) ** 2) / (8 * square)),
    )
    return (
        F.when(square == 0, 1.0)
        .when(scaled < 1, 1 - math.sqrt(math.tau) / scaled * dual)
        .otherwise(2 * alternating)
    )


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """The upper tail of the chi-square distribution.

    For whole degrees of freedom it is a finite sum with a term for every two of them, plus a normal
    tail if they are odd. Terms are carried as logarithms so that the early ones can't underflow.
    """
    half, odd = statistic / 2, degrees % 2
    first_term = (
        F.when(odd == 1, F.log(half) / 2 - math.lgamma(1.5)).otherwise(0.0) - half
    )
    start = F.struct(
        F.when(odd == 1, _erfc(F.sqrt(half))).otherwise(0.0).alias("total"),
        first_term.alias("log_term"),
        (1 + odd / 2).alias("order"),
    )

    def add_term(state: Column, _: Column) -> Column:
        return F.struct(
            (state.total + F.exp(state.log_term)).alias("total"),
            (state.log_term + F.log(half / state.order)).alias("log_term"),
            (state.order + 1).alias("order"),
        )

    terms = F.array_repeat(F.lit(0), F.floor(degrees / 2).cast("int"))
    return F.when(statistic <= 0, 1.0).otherwise(
        F.aggregate(terms, start, add_term).total
    )


def _erfc(x: Column) -> Column:
    """The complementary error function: a power series below 2, a continued fraction from there."""
    terms = _descending_sequence(_ERFC_TERMS)
    density = F.exp(-x * x) / math.sqrt(math.pi)
    series = F.aggregate(
        terms, F.lit(1.0), lambda rest, k: 1 + rest * 2 * x * x / (2 * k + 1)
    )
    fraction = F.aggregate(terms, x, lambda rest, k: x + k / (2 * rest))
    return F.when(x < 2, 1 - 2 * x * density * series).otherwise(density / fraction)


def _descending_sequence(terms: int) -> Column:
    return F.expr(f"sequence({terms}, 1)")
