"""Assemble feature columns into Spark ML vectors, and unpack vectors into columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cohortkit.functions.columns import sql_double, sql_name
from cohortkit.operators.moments import moments
from cohortkit.operators.preparation import Preparation


@dataclass(frozen=True)
class Features:
    """A model's ordered input columns and their transformations.

    ``levels`` maps encoded nominal columns to their cardinality. Columns in ``deviations`` are
    divided by the given standard deviation, or set to 0 if it is 0. Columns in ``cuts`` are replaced
    by their bin index: the number of ascending bin edges below the value. Nulls are treated as 0.
    """

    names: Sequence[str]
    levels: Mapping[str, int] = field(default_factory=dict)
    deviations: Mapping[str, float] = field(default_factory=dict)
    cuts: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def of(cls, preprocessor: Preparation, exclude: Collection[str] = ()) -> Features:
        """Build a spec from the columns the preprocessor retains, except those in ``exclude``, such as the label."""
        return cls(
            [column for column in preprocessor.kept if column not in exclude],
            preprocessor.codes.sizes,
        )

    @property
    def most_levels(self) -> int:
        return max((self.levels.get(name, 0) for name in self.names), default=0)

    def scaled_over(self, df: DataFrame) -> Features:
        """Return a spec that scales all columns, including category codes, to unit variance over ``df``.

        Values are not centred.
        """
        return self.scaled_by(
            {name: stats.deviation for name, stats in moments(df, self.names).items()}
        )

    def scaled_by(self, stddevs: Mapping[str, float]) -> Features:
        return Features(
            self.names, deviations={name: stddevs.get(name, 0.0) for name in self.names}
        )

    def factor(self, name: str) -> float:
        """Return the column's scale factor."""
        stddev = self.deviations.get(name, 1.0)
        return 1 / stddev if stddev else 0.0

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column, with metadata that names each feature and marks the categorical ones."""
        input_cols = [f"_element{index}" for index in range(len(self.names))]
        inputs_df = df.selectExpr(
            "*",
            *[
                f"{self._element(name)} AS {alias}"
                for name, alias in zip(self.names, input_cols)
            ],
        )
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(inputs_df)
        return assembled_df.drop(*input_cols).withMetadata("features", self._metadata())

    def elements(self) -> list[Column]:
        """Return one column expression per element of the vector that ``assemble`` builds."""
        return [expr(self._element(name)) for name in self.names]

    def _element(self, name: str) -> str:
        value_sql = f"coalesce(CAST({sql_name(name)} AS DOUBLE), 0D)"
        if name in self.deviations:
            return f"({value_sql} * {sql_double(self.factor(name))})"
        return (
            _bin_index_sql(value_sql, self.cuts[name])
            if name in self.cuts
            else value_sql
        )

    def _metadata(self) -> dict:
        attributes: dict[str, list[dict]] = {}
        for index, name in enumerate(self.names):
            cardinality = self.levels.get(name, 0)
            attr_type, extra_fields = (
                ("nominal", {"num_vals": cardinality})
                if cardinality > 1
                else ("numeric", {})
            )
            attributes.setdefault(attr_type, []).append(
                {"idx": index, "name": name, **extra_fields}
            )
        return {"ml_attr": {"num_attrs": len(self.names), "attrs": attributes}}


def unpack_vector(
    df: DataFrame,
    keep_cols: Sequence[str],
    output_cols: Sequence[str],
    vector_col: str = "features",
) -> DataFrame:
    """Select ``keep_cols`` and expand ``vector_col`` into one column per element."""
    exprs = [
        f"_elements[{index}] AS {sql_name(name)}"
        for index, name in enumerate(output_cols)
    ]
    return df.select(
        *keep_cols, vector_to_array(col(vector_col)).alias("_elements")
    ).selectExpr(*keep_cols, *exprs)


def _bin_index_sql(value_sql: str, bin_edges: Sequence[float], offset: int = 0) -> str:
    """Build nested SQL ``IF`` expressions that find a value's bin index by binary search."""
    if not bin_edges:
        return f"{offset}D"
    middle = len(bin_edges) // 2
    lower = _bin_index_sql(value_sql, bin_edges[:middle], offset)
    upper = _bin_index_sql(value_sql, bin_edges[middle + 1 :], offset + middle + 1)
    return f"IF({value_sql} <= {sql_double(bin_edges[middle])}, {lower}, {upper})"
