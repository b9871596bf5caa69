"""Deterministic pseudorandom values generated by hashing a row id.

Unlike `rand`, they don't depend on partitioning or row order, so a task retried after executor
loss produces exactly the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit integer. Different salts give independent values.

    The hash is a bijection on 64-bit ids, so distinct ids never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), row_id)


def uniform(row_id: Column | str, seed: int, salt: str) -> Column:
    """A uniform number strictly between 0 and 1."""
    return (F.shiftrightunsigned(draw(row_id, seed, salt), 12) + 0.5) / float(2**52)


def standard_normal(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(row_id, seed, f"{salt} radius")))
    return radius * F.cos(math.tau * uniform(row_id, seed, f"{salt} angle"))
