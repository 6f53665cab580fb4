"""One-hot encoding and sparse feature vectors, built with native Spark expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, transform, unwrap_udt

from tipsmith.errors import TooManyValuesError
from tipsmith.functions.sql_text import quoted
from tipsmith.layout import LICENSE_INDEX
from tipsmith.operators.labels import LabelIndex, build_ascending_indexes
from tipsmith.operators.validation import Features
from tipsmith.sources.inputs import create_local_df

_MAX_SLOTS = 2**31 - 1


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder that concatenates one block per integer column, using values as offsets."""

    widths: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "OneHot":
        """Fit the encoder, setting each block's width to the column's maximum plus 1."""
        maxima = df.selectExpr(*(f"max({quoted(name)})" for name in names)).first()
        return cls(
            {
                n: 0 if max_value is None else max(max_value + 1, 0)
                for n, max_value in zip(names, maxima)
            }
        )

    @property
    def size(self) -> int:
        return sum(self.widths.values())

    def slots(self) -> list[str]:
        """Return SQL for each column's vector index, which is -1 for null or out-of-range values."""
        offsets = accumulate(self.widths.values(), initial=0)
        return [
            f"if({quoted(n)} >= 0 AND {quoted(n)} < {width}, int({offset} + {quoted(n)}), -1)"
            for (n, width), offset in zip(self.widths.items(), offsets)
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the vector's ``size`` and its ``active`` indices in ascending order."""
        active_indices = expr(_active_slots_sql(self.slots()))
        return df.withColumns(
            {"size": _vector_size(self.size), "active": active_indices}
        )


@dataclass(frozen=True)
class CompactOneHot:
    """One-hot encoder with one slot per observed value of each column, in ascending order."""

    indexes: Mapping[str, LabelIndex]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the vector's ``size`` and ``active`` indices. Null or unseen values encode as zeros."""
        encoded_df, slot_exprs, offset = df, [], 0
        for i, (name, index) in enumerate(self.indexes.items()):
            encoded_df = index.look_up(encoded_df, name, f"_slot_{i}")
            slot_exprs.append(f"coalesce({offset} + _slot_{i}, -1)")
            offset += index.size
        vector_cols = _vector_size(offset).alias("size"), expr(
            _active_slots_sql(slot_exprs)
        ).alias("active")
        return encoded_df.select(*map(quoted, df.columns), *vector_cols)


def one_hot(
    df: DataFrame, names: Sequence[str], compact: bool = False
) -> OneHot | CompactOneHot:
    """Fit a one-hot encoder on the columns. Without ``compact``, the year 2021 needs 2,022 slots."""
    return (
        CompactOneHot(build_ascending_indexes(df, names))
        if compact
        else OneHot.fit(df, names)
    )


def filter_encodable_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep rows where all the named columns are non-null and non-negative, as encoding requires."""
    return df.filter(" AND ".join(f"{quoted(name)} >= 0" for name in names))


def assemble_features(encoding: OneHot, continuous_cols: Sequence[str]) -> Column:
    """Build a sparse vector (``size``, ``indices``, ``entries``) of one-hot, then continuous features."""
    value_exprs = [f"coalesce(double({quoted(name)}), 0D)" for name in continuous_cols]
    one_hot_indices = _active_slots_sql(encoding.slots())
    continuous_indices = _active_slots_sql(
        [f"if({x} <> 0, {encoding.size + i}, -1)" for i, x in enumerate(value_exprs)]
    )
    nonzero_values = f"array_remove(array({', '.join(value_exprs)}), 0D)"
    return struct(
        _vector_size(encoding.size + len(continuous_cols)).alias("size"),
        expr(f"{one_hot_indices} || {continuous_indices}").alias("indices"),
        expr(f"array_repeat(1D, size({one_hot_indices})) || {nonzero_values}").alias(
            "entries"
        ),
    )


def with_mllib_vector(
    df: DataFrame, encoding: OneHot, continuous_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the ``assemble_features`` vector in MLlib format. Inputs must have no missing values."""
    _vector_size(encoding.size + len(continuous_cols))
    widths = {name: width for name, width in encoding.widths.items() if width}
    value_cols, vector_cols = (
        [f"_{prefix}_{i}" for i in range(len(widths))] for prefix in ("value", "block")
    )
    # OneHotEncoder encodes values above the fitted range as all zeros, but rejects negative values.
    bounded_exprs = (
        f"if({quoted(n)} < 0, {w}, least({quoted(n)}, {w}))" for n, w in widths.items()
    )
    encoded_df = df.withColumns(dict(zip(value_cols, map(expr, bounded_exprs))))
    if widths:
        # Fitting on a single row of per-column maxima gives the encoder the required block widths.
        schema = ", ".join(f"{name} bigint" for name in value_cols)
        maxima_df = create_local_df(
            df.sparkSession, [[width - 1 for width in widths.values()]], schema
        )
        encoder = OneHotEncoder(
            inputCols=value_cols, outputCols=vector_cols, handleInvalid="keep"
        )
        encoded_df = encoder.fit(maxima_df).transform(encoded_df)
    assembled_df = VectorAssembler(
        inputCols=[*vector_cols, *continuous_cols], outputCol=output_col
    ).transform(encoded_df)
    # Clear VectorAssembler's per-slot column metadata, which would be repeated in every output file.
    return assembled_df.withMetadata(output_col, {}).drop(*value_cols, *vector_cols)


def unpack_vector(name: str) -> Column:
    """Convert a sparse or dense MLlib vector to a struct of ``size``, ``indices`` and ``entries``."""
    vector = unwrap_udt(quoted(name))
    dense_indices = transform(vector["values"], lambda _, i: i)
    return struct(
        coalesce(vector["size"], F.size(vector["values"])).alias("size"),
        coalesce(vector["indices"], dense_indices).alias("indices"),
        vector["values"].alias("entries"),
    )


def feature_layout(trips: DataFrame, features: Features) -> DataFrame:
    """Return each feature's offset and width in the vector built by ``assemble_features``."""
    widths = OneHot.fit(trips, features.categorical).widths
    blocks = [(name, "categorical", width) for name, width in widths.items()]
    blocks += [
        (name, "continuous", 1) for name in (*features.continuous, LICENSE_INDEX)
    ]
    offsets = accumulate((width for _, _, width in blocks), initial=0)
    return create_local_df(
        trips.sparkSession,
        (
            (position, *block, offset)
            for position, (block, offset) in enumerate(zip(blocks, offsets))
        ),
        "position int, feature string, role string, width bigint, first_slot bigint",
    )


def _active_slots_sql(slot_exprs: Sequence[str]) -> str:
    """Return SQL for an array of the active vector indices, excluding the -1 sentinel."""
    return f"array_remove(array({', '.join(['-1', *slot_exprs])}), -1)"


def _vector_size(n_slots: int) -> Column:
    if n_slots > _MAX_SLOTS:
        raise TooManyValuesError(
            f"A vector cannot have {n_slots} slots. Use a compact encoding."
        )
    return lit(n_slots)
