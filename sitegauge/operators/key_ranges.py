"""Key lookups on a table sorted by key, using range predicates for data skipping."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from sitegauge.operators.lookup import SelectiveLookup

# Integer keys are grouped into KEY_BUCKETS buckets, which are merged into at most MAX_RANGES scan ranges.
KEY_BUCKETS = 1024
MAX_RANGES = 32


class KeyRanges:
    """The distinct rows of ``keys``, with ranges covering the leading column if it is an integer or string.

    Pass ``unique=True`` if the rows are already distinct to skip the deduplication shuffle.
    """

    def __init__(self, keys: DataFrame, unique: bool = False) -> None:
        self.leading = keys.schema[0]
        bounds = {"low": F.min(self.leading.name), "high": F.max(self.leading.name)}
        self.keys = SelectiveLookup(
            keys.dropna() if unique else keys.dropna().distinct(),
            keys.columns,
            **bounds
        )
        self.condition = self._covering_condition()

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a key. The ranges are pushed down to skip files and pages."""
        return self.keys.join(df.filter(self.condition), "left_semi").select(
            *df.columns
        )

    def _covering_condition(self) -> Column:
        key = F.col(self.leading.name)
        metrics = self.keys.measured
        if not isinstance(self.leading.dataType, IntegralType | StringType):
            return F.lit(True)
        if metrics["row_count"] <= MAX_RANGES:
            ranges = [
                (value, value) for (value,) in self.keys.rows.select(key).collect()
            ]
        elif isinstance(self.leading.dataType, IntegralType):
            width = (metrics["high"] - metrics["low"]) // KEY_BUCKETS + 1
            buckets = self.keys.rows.groupBy(
                F.call_function("div", key, F.lit(width))
            ).agg(F.min(key), F.max(key))
            ranges = _split_at_largest_gaps(
                sorted(bucket[1:] for bucket in buckets.collect())
            )
        else:
            ranges = [(metrics["low"], metrics["high"])]
        return reduce(
            or_, [key.between(low, high) for low, high in ranges], F.lit(False)
        )


def _split_at_largest_gaps(buckets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = sorted(indices_by_gap[: MAX_RANGES - 1])
    return [
        (buckets[start][0], buckets[stop - 1][1])
        for start, stop in zip([0, *splits], [*splits, len(buckets)])
    ]
