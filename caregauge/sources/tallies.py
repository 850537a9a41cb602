"""Row counts collected as observed metrics, without an extra pass over the data."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Counts the rows matching each named SQL condition. Counts are available after the first action on ``of(df)``.

    Counts observed in the action's final stage are exact. Counts observed before a shuffle are inflated if that stage
    is recomputed after executor loss.
    """

    def __init__(self, **conditions: str):
        self._conditions = conditions
        self._observation = Observation()

    def of(self, df: DataFrame) -> DataFrame:
        counts = (
            F.expr(f"count_if({condition})").alias(name)
            for name, condition in self._conditions.items()
        )
        return df.observe(self._observation, *counts)

    def __getitem__(self, name: str) -> int:
        # An empty stage is pruned from the plan, leaving a metrics row with no fields that PySpark can't read.
        return (
            self._observation.get[name]
            if self._observation._jo.getRow().length()
            else 0
        )
