"""Feature standardisation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnScaler:
    """The mean and population standard deviation of a column."""

    name: str
    mean: float
    sd: float

    def standardized(self) -> Column:
        """Return the column's z-score, or 0 if the column is constant."""
        return (F.col(self.name) - self.mean) / self.sd if self.sd > 0 else F.lit(0.0)


def fit_scalers(df: DataFrame, columns: Sequence[str]) -> list[ColumnScaler]:
    """Fit a scaler for each column. If `df` is empty, every column is treated as constant."""
    moments = df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    return [
        ColumnScaler(name, mean or 0.0, sd or 0.0)
        for name, (mean, sd) in zip(columns, moments)
    ]
