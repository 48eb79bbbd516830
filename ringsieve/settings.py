"""Run configuration and the date ranges derived from it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENT = "cur"
PREVIOUS = "prev"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day``; ``None`` leaves that side unbounded."""

    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self) -> None:
        if self.first_day and self.last_day and self.first_day > self.last_day:
            raise ValueError(
                f"period starts on {self.first_day}, after its last day {self.last_day}"
            )

    @classmethod
    def before(
        cls, as_of: date, start_offset: int, end_offset: int | None = None
    ) -> Period:
        """Return the period from ``start_offset`` (inclusive) to ``end_offset`` (exclusive) days before ``as_of``."""
        last_day = (
            None if end_offset is None else as_of - timedelta(days=end_offset + 1)
        )
        return cls(as_of - timedelta(days=start_offset), last_day)

    def open_ended(self) -> Period:
        """Return this period without an end date, for tables whose rows arrive later than their order."""
        return Period(self.first_day)

    def shifted(self, days: int) -> Period:
        """Return this period shifted forward by ``days``."""
        return Period(
            *(
                day and day + timedelta(days=days)
                for day in (self.first_day, self.last_day)
            )
        )

    def holds(self, day: date) -> bool:
        """Return whether ``day`` falls within this period."""
        return (self.first_day or date.min) <= day <= (self.last_day or date.max)

    def overlaps(self, other: Period) -> bool:
        """Return whether this period shares at least one day with ``other``."""
        return self.holds(other.first_day or date.min) or other.holds(
            self.first_day or date.min
        )

    def contains(self, column: str) -> Column:
        """Build a filter on a date or timestamp column, using literals for predicate pushdown and partition pruning."""
        condition = F.lit(True)
        if self.first_day:
            condition &= F.col(column) >= F.lit(self.first_day)
        if self.last_day:
            condition &= F.col(column) < F.date_add(F.lit(self.last_day), 1)
        return condition


ALL_DATES = Period()


@dataclass(frozen=True)
class ModelSizes:
    """Number of trees per model. The defaults are the production values."""

    isolation_trees: int = 200
    light_isolation_trees: int = 100
    boosted_classifier_trees: int = 300
    forest_classifier_trees: int = 200
    boosted_regressor_trees: int = 200
    forest_regressor_trees: int = 100
    forecast_trees: int = 40


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    Attributes:
        as_of: Run date, under which outputs are stored.
        days: Number of days before ``as_of`` that the current period starts; also the length of the previous period.
        output_dir: Output directory. Defaults to a new directory under ``spark.checkpoint.dir``.
        seed: Random seed for all sampling and model training.
        sizes: Number of trees per model.
        training_partitions: Number of partitions for model training; set it to the cluster's core count for large runs.
            Defaults to one per 20,000 training rows, with a minimum of four. Like the seed, it affects random sampling.
        features_per_tree: Sample 80% of the features per tree instead of per node in the ensemble's boosted models.
            This requires one Spark fit per tree and is several times slower.
        from_stored: Reuse the profile, graph, gangs, tags and scores stored for ``as_of`` by earlier jobs.
        backfill: End the current period before ``as_of``. Otherwise it also includes all data loaded since.
    """

    as_of: date = date(2026, 8, 27)
    days: int = 90
    output_dir: str | None = None
    seed: int = 42
    sizes: ModelSizes = ModelSizes()
    training_partitions: int | None = None
    features_per_tree: bool = False
    from_stored: bool = False
    backfill: bool = False

    def period(self, period_name: str) -> Period:
        """Return the load date range of the current or previous period."""
        if period_name == PREVIOUS:
            return Period.before(self.as_of, 2 * self.days, self.days)
        return Period.before(self.as_of, self.days, 0 if self.backfill else None)

    def snapshot_date(self, period_name: str) -> date:
        """Return the date under which a period's outputs are stored: the day after the period ends."""
        return self.as_of - timedelta(days=self.days if period_name == PREVIOUS else 0)


DEFAULT_SETTINGS = Settings()
