"""Deterministic hash-based sampling and pseudorandom values.

Results do not depend on row order, file partitioning or the number of
task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tipsmith.functions.sql_text import quoted


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return whether the first 32 bits of ``md5("<seed>:<key>")`` are below ``fraction * 2**32``.

    The sample is reproducible in any engine with MD5. A null key is treated as an empty string.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A chance must lie between 0 and 1, not {fraction}.")
    threshold = math.ceil(fraction * 2**32)
    if threshold == 2**32:
        return lit(True)
    digest = md5(concat_ws("", lit(f"{seed}:"), col(key).cast("string")))
    return digest < f"{threshold:08x}"


def hash_uniform(columns: Sequence[str | Column], seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the column values."""
    values = (
        quoted(column) if isinstance(column, str) else column for column in columns
    )
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(2**53)


def row_hash(names: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns plus their null flags, since Spark's hash skips nulls."""
    columns = list(map(quoted, names))
    return expr(
        f"xxhash64({', '.join([*columns, *(f'isnull({name})' for name in columns)])})"
    )


def assign_fold(key: str, n_folds: int, seed: int | None = None) -> Column:
    """Assign a zero-based fold: the integer key modulo ``n_folds``, hashed first if seeded."""
    fold_key = col(key) if seed is None else xxhash64(lit(seed), key)
    return pmod(fold_key, lit(n_folds)).cast("int")
