"""Z-score scaling using the population standard deviation.

MLlib's scaler uses the sample standard deviation and rejects nulls.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop, when

from tillwatch.operators.selection import unpivot_columns
from tillwatch.runtime import records_to_df

SCALER_SCHEMA = "feature_name string, mean_value double, deviation double"


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and standard deviation. Both are None for a column that had no finite values."""

    parameters: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's mean and standard deviation over its finite values.

        Constant columns get a standard deviation of 1.
        """
        is_constant = F.min("value") == F.max("value")
        stats_df = (
            unpivot_columns(df, columns)
            .groupBy("position")
            .agg(
                when(is_constant, F.min("value")).otherwise(avg("value")),
                when(is_constant, 1.0).otherwise(stddev_pop("value")),
            )
        )
        stats = {
            position: (mean, stddev) for position, mean, stddev in stats_df.collect()
        }
        return cls(
            {
                name: stats.get(position, (None, None))
                for position, name in enumerate(columns)
            }
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a scaler from a DataFrame produced by `to_table`."""
        return cls(
            {
                row.feature_name: (row.mean_value, row.deviation)
                for row in table.collect()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler to a DataFrame with one row per scaled column."""
        records = (
            {"feature_name": name, "mean_value": mean, "deviation": stddev}
            for name, (mean, stddev) in self.parameters.items()
        )
        return records_to_df(spark, records, SCALER_SCHEMA)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the scaled columns with their z-scores. Null, NaN and infinite values are preserved."""
        return df.selectExpr(*map(self._scaled, df.columns))

    def _scaled(self, name: str) -> str:
        if name not in self.parameters:
            return f"`{name}`"
        mean, stddev = (
            "NULL" if value is None else f"'{value!r}'"
            for value in self.parameters[name]
        )
        return f"(`{name}` - double({mean})) / double({stddev}) AS `{name}`"


IDENTITY_SCALER = Scaler({})
