"""Per-key operations in a single shuffle, with separate handling for skewed keys that are too large for one task.

Rows partitioned by a key can be deduplicated, grouped, ranked and joined on it without another shuffle. That is only
safe when no key is large, so *skewed* keys are detected first and their rows use a plan that spreads them across
partitions. Every row goes through exactly one of the two plans, and both produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringsieve.operators.joins import lookup

DataFrameTransform = Callable[..., DataFrame]

CROWD_ROWS = 50_000
# Key counts are estimated by sampling. This is the expected number of sampled rows for a key at the skew threshold.
_NUM_PROBES = 64


@dataclass(frozen=True)
class SkewedKeys:
    """The skewed ``values`` of the string column ``key``, possibly including null. They affect the plan, not the result."""

    key: str
    values: frozenset[str | None] = frozenset()

    @classmethod
    def of(
        cls, key: str, *tables: DataFrame, crowd_rows: int | None = None
    ) -> SkewedKeys:
        """Detect keys with more than about ``crowd_rows`` rows across ``tables``, which should be cheap to scan."""
        crowd_rows = crowd_rows or CROWD_ROWS
        fraction = min(_NUM_PROBES / crowd_rows, 1.0)
        keys = reduce(
            lambda acc, df: acc.union(df), (table.select(key) for table in tables)
        )
        counts = keys.sample(fraction=fraction, seed=0).groupBy(key).count()
        return cls(
            key,
            frozenset(
                row[key]
                for row in counts.filter(
                    F.col("count") > fraction * crowd_rows
                ).collect()
            ),
        )

    def apart(
        self,
        regular_fn: DataFrameTransform,
        skewed_fn: DataFrameTransform,
        *tables: DataFrame,
    ) -> DataFrame:
        """Apply ``skewed_fn`` to rows with skewed keys and ``regular_fn`` to the rest, then union the results."""
        if not self.values:
            return regular_fn(*tables)
        key = F.col(self.key)
        is_skewed = F.when(key.isNull(), None in self.values).otherwise(
            key.isin(sorted(self.values - {None}))
        )
        regular_dfs, skewed_dfs = (
            [table.filter(condition) for table in tables]
            for condition in (~is_skewed, is_skewed)
        )
        return regular_fn(*regular_dfs).unionByName(skewed_fn(*skewed_dfs))

    def per_key(self, transform: DataFrameTransform, rows: DataFrame) -> DataFrame:
        """Apply ``transform``, which must not combine rows across keys. Non-skewed rows are shuffled only once."""
        return self.apart(
            lambda df: transform(df.repartition(self.key)), transform, rows
        )

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows. Non-skewed keys stay co-located, so later aggregations by key shuffle little data."""
        return self.per_key(lambda df: df.distinct(), rows)

    def lookup(
        self,
        facts: DataFrame,
        *tables: DataFrame,
        how: str = "left",
        distinct: bool = False,
    ) -> DataFrame:
        """Join ``facts``, deduplicated first if ``distinct`` is set, to tables with one or a few rows per key.

        The facts are shuffled once for all steps, and a table that was just aggregated by the key is not reshuffled.
        """

        def join_regular(rows: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
            rows = rows.repartition(self.key).distinct() if distinct else rows
            return reduce(
                lambda joined, table: joined.join(table, self.key, how),
                lookup_dfs,
                rows,
            )

        def join_skewed(rows: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
            return self._spread_join(
                rows.distinct() if distinct else rows, lookup_dfs, how
            )

        return self.apart(join_regular, join_skewed, facts, *tables)

    def expand(
        self, facts: DataFrame, table: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``facts`` to the distinct rows of ``table``, shuffling each side once."""
        return self.apart(
            lambda rows, lookup_df: rows.join(
                lookup_df.repartition(self.key).distinct(), self.key, how
            ),
            lambda rows, lookup_df: self._spread_join(
                rows, [lookup_df.distinct()], how
            ),
            facts,
            table,
        )

    def _spread_join(
        self, facts: DataFrame, tables: Iterable[DataFrame], how: str
    ) -> DataFrame:
        joined = facts.withColumn("_lot", F.xxhash64(*facts.columns))
        for table in tables:
            joined = lookup(joined, table, self.key, how, spread_by="_lot")
        return joined.drop("_lot")
