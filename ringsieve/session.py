"""SparkSession setup and storage of intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs have many stages, so cache more generated code and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SMALL_LOOP_MAX_ROWS = 200_000

# Run queries over single-partition tables without shuffles, adaptive replanning or whole-stage codegen.
_SINGLE_STAGE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.maxSinglePartitionBytes": str(2**63 - 1),
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.ui.explainMode": "simple",
}
_single_stage_sessions: WeakKeyDictionary[SparkSession, SparkSession] = (
    WeakKeyDictionary()
)
_active_step_tables: ContextVar[StepTables | None] = ContextVar(
    "spool_owner", default=None
)


def build_session(
    app_name: str = "ringsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to every executor.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ringsieve-"))
    return checkpoint_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory to truncate its lineage and survive executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def spool(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, so that the planner sees its actual size.

    By contrast, a checkpoint from :func:`materialize` inherits the size estimate and does not support column pruning.
    """
    if step_tables := _active_step_tables.get():
        return step_tables.write(frame)
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_spools(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread spooled inside the block. Results must be written before then."""
    with StepTables(spark) as step_tables:
        token = _active_step_tables.set(step_tables)
        try:
            yield
        finally:
            _active_step_tables.reset(token)


class StepTables:
    """Manage an algorithm's intermediate Parquet tables, deleting them once they are no longer needed.

    Only directories created by :meth:`write` are deleted. Exiting the ``with`` block releases all remaining tables,
    so the result must be materialized before then.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> StepTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def write(self, frame: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Write ``frame`` to a new directory, release ``replacing`` and return a DataFrame over the new files."""
        path = new_scratch_path(self._spark, "step")
        frame.write.parquet(path)
        table = self._spark.read.schema(frame.schema).parquet(path)
        self._folders[table] = path
        self.release(replacing)
        return table

    def release(self, *tables: DataFrame | None) -> None:
        """Delete the given tables, ignoring any that were not created by :meth:`write`."""
        for table in tables:
            if table in self._folders:
                hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(
                    self._folders.pop(table)
                )
                hadoop_path.getFileSystem(
                    self._spark._jsc.hadoopConfiguration()
                ).delete(hadoop_path, True)


class LoopTables(StepTables):
    """Manage intermediate tables for a loop of many short queries that read only these tables.

    Each write also computes a row count and any additional metrics. While no table exceeds ``max_small_rows`` rows,
    planning scans and shuffles would dominate the runtime, so tables are stored as single-partition checkpoints in a
    session that plans no shuffles. The queries and their results are the same in both modes.
    """

    def __init__(
        self, spark: SparkSession, max_small_rows: int = SMALL_LOOP_MAX_ROWS
    ) -> None:
        super().__init__(spark)
        self._small_rows = max_small_rows
        self.measures: dict[DataFrame, dict[str, Any]] = {}

    def nested(self) -> LoopTables:
        """Return a manager for an inner loop, whose tables are sized and released independently."""
        return LoopTables(self._spark, self._small_rows)

    def write(
        self, frame: DataFrame, replacing: DataFrame | None = None, **aggregates: Column
    ) -> DataFrame:
        """Store ``frame``, release ``replacing`` and record ``rows`` and the ``aggregates`` in ``measures[table]``."""
        agg_exprs = [
            aggregate.alias(name)
            for name, aggregate in {"rows": F.count("*"), **aggregates}.items()
        ]
        single_stage_session = _get_single_stage_session(self._spark)
        # In Spark 4.1 an Observation makes its session unserializable, along with every MLlib model that has a
        # training summary, so never register one on the caller's session.
        if frame.sparkSession is single_stage_session:
            observation = Observation()
            stored_df = materialize(frame.coalesce(1).observe(observation, *agg_exprs))
            metrics = observation.get
        else:
            stored_df = super().write(frame)
            metrics = stored_df.agg(*agg_exprs).first().asDict()
        self.release(replacing)

        if (
            max(
                table_metrics["rows"]
                for table_metrics in (metrics, *self.measures.values())
            )
            > self._small_rows
        ):
            table = (
                super().write(stored_df)
                if stored_df.sparkSession is single_stage_session
                else stored_df
            )
        else:
            if stored_df in self._folders:
                parquet_df = stored_df
                stored_df = single_stage_session.read.schema(frame.schema).parquet(
                    self._folders[stored_df]
                )
                stored_df = materialize(stored_df.coalesce(1))
                self.release(parquet_df)
            # The limit drops no rows. It caps the checkpoint's inherited size estimate, which would compound each step.
            table = stored_df.limit(max(metrics["rows"], 1))
        self.measures[table] = metrics
        return table

    def release(self, *tables: DataFrame | None) -> None:
        """Delete the given tables and their metrics. Checkpoints are left to Spark's ContextCleaner."""
        super().release(*tables)
        for table in tables:
            self.measures.pop(table, None)

    def sql(self, text: str, **inputs: object) -> DataFrame:
        """Run ``spark.sql`` with loop DataFrames and literals, using the caller's session if any input is large."""
        dfs = {
            name: value
            for name, value in inputs.items()
            if isinstance(value, DataFrame)
        }
        small_names = [
            name
            for name, df in dfs.items()
            if df.sparkSession is _get_single_stage_session(self._spark)
        ]
        if len(small_names) == len(dfs):
            return _get_single_stage_session(self._spark).sql(text, **inputs)
        for name in small_names:
            inputs[name] = create_small_df(
                self._spark, [], dfs[name].schema.toDDL()
            ).union(dfs[name])
        return self._spark.sql(text, **inputs)

    def result(self, frame: DataFrame) -> DataFrame:
        """Write the loop's result to a table that is kept after cleanup, and read it in the caller's session."""
        path = new_scratch_path(self._spark, "table")
        frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)


def _get_single_stage_session(spark: SparkSession) -> SparkSession:
    """Return the cached single-stage session for ``spark``. Concurrent callers all get the same instance."""
    if spark not in _single_stage_sessions:
        session = spark.newSession()
        for name, value in _SINGLE_STAGE_SETTINGS.items():
            session.conf.set(name, value)
        _single_stage_sessions.setdefault(spark, session)
    return _single_stage_sessions[spark]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model parameters, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently and return their results by key. Raises if any action fails."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently_as_list(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` with :func:`run_concurrently` and return their results in argument order."""
    return list(run_concurrently(spark, dict(enumerate(actions))).values())
