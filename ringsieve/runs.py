"""The two scheduled pipelines. Both chain jobs through their stored outputs and can resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.behavior.arbitrage import arbitrage_device_tags, cabin_arbitrage_devices
from ringsieve.behavior.sequence import sequence_features
from ringsieve.extracts.orders import (
    explode_detail_tickets,
    order_detail,
    order_detail_export,
)
from ringsieve.extracts.profile import device_profile_export
from ringsieve.gangs.evolution import (
    PeriodGangs,
    escaped_gangs,
    gang_transitions,
    load_orders_and_tickets,
)
from ringsieve.gangs.fingerprints import fingerprint_gangs
from ringsieve.gangs.identity import (
    get_gang_devices,
    identity_components,
    identity_gang_detection,
)
from ringsieve.gangs.routes import route_graph_fusion
from ringsieve.gangs.tags import community_tag_upsert
from ringsieve.investigation.devices import merged_device_report
from ringsieve.investigation.quality import data_quality_report, report_missing_outputs
from ringsieve.scoring.tiers import device_risk_scoring, previous_period_tiers
from ringsieve.session import create_small_df, run_concurrently_as_list
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS, PREVIOUS, Settings
from ringsieve.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from ringsieve.sources.store import OutputStore

log = logging.getLogger(__name__)

# Each stage is named after its main output.
PERIOD_STAGES = (
    "device_profile_export",
    "device_risk_scoring",
    "identity_gang_detection",
    "merged_device_report",
    "order_detail_export",
    "sequence_features",
    "arbitrage_device_tags",
    "community_tag_upsert",
    "route_graph_fusion",
    "fingerprint_gangs",
    "cabin_arbitrage_devices",
    "data_quality_report",
)
EVOLUTION_STAGES = (
    "previous_period_tiers",
    "risky_device_orders",
    "gang_transitions",
    "escaped_gangs",
)

_BOOKING_TABLES = (
    "raw_orders",
    "tickets",
    "payments",
    "payment_accounts",
    "compensations",
    "settlements",
)


def current_period_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    confirmed: Sequence[str] = (),
    restart: bool = False,
) -> DataFrame:
    """Process one period from the raw tables to validated, dated snapshots, and return one row per stage.

    A rerun on the same output directory skips completed stages unless ``restart`` is set.
    Outputs are published to the ``published_outputs`` table only if every failed quality check
    is listed in ``confirmed``.
    """
    for name in (*_BOOKING_TABLES, "case_tags"):
        conform_to_schema(
            name, spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_SCHEMAS[name]
        )
    store = OutputStore(spark, settings.output_dir)
    journal = RunJournal(store, settings, "current_period_run", PERIOD_STAGES, restart)
    job_args = (
        spark,
        data_dir,
        replace(settings, output_dir=store.folder, from_stored=True),
    )

    def export_profile_and_graph() -> DataFrame:
        profile_df = device_profile_export(*job_args)
        identity_components(*job_args)
        return profile_df

    def run_scoring_stages() -> None:
        journal.stage("device_risk_scoring", lambda: device_risk_scoring(*job_args))
        scores_df = store.snapshot("device_risk_scoring", settings.as_of).read()
        journal.stage(
            "identity_gang_detection",
            lambda: identity_gang_detection(*job_args, tiers=scores_df),
        )
        journal.stage("merged_device_report", lambda: merged_device_report(*job_args))

    def run_order_stages() -> None:
        tags_snapshot = store.snapshot("community_tag_upsert", settings.as_of)
        journal.stage("order_detail_export", lambda: order_detail_export(*job_args))
        journal.stage("sequence_features", lambda: sequence_features(*job_args))
        journal.stage("arbitrage_device_tags", lambda: arbitrage_device_tags(*job_args))
        journal.stage(
            "community_tag_upsert",
            lambda: tags_snapshot.write(community_tag_upsert(*job_args)),
        )
        journal.stage("route_graph_fusion", lambda: route_graph_fusion(*job_args))
        journal.stage("fingerprint_gangs", lambda: fingerprint_gangs(*job_args))
        journal.stage(
            "cabin_arbitrage_devices", lambda: cabin_arbitrage_devices(*job_args)
        )

    journal.stage("device_profile_export", export_profile_and_graph)
    # Gradient boosting leaves most of the cluster idle, so run the stages that need no scores concurrently.
    run_concurrently_as_list(spark, run_scoring_stages, run_order_stages)
    journal.stage("data_quality_report", lambda: data_quality_report(*job_args))

    checks_df = store.snapshot("data_quality_report", settings.as_of).read()
    failed_checks = {
        row.check_name for row in checks_df.filter(F.col("result") == "FAIL").collect()
    }
    blockers = [
        *report_missing_outputs(store, settings, PERIOD_STAGES),
        *sorted(failed_checks - set(confirmed)),
    ]
    if blockers:
        log.warning(
            "the outputs of %s are held back because of: %s",
            settings.as_of,
            ", ".join(blockers),
        )
    else:
        output_dirs = [
            (name, store.snapshot(name, settings.as_of).current_folder())
            for name in PERIOD_STAGES
        ]
        store.snapshot("published_outputs", settings.as_of).write(
            create_small_df(spark, output_dirs, "output string, folder string")
        )
    return journal.entries()


def period_evolution_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    restart: bool = False,
) -> DataFrame:
    """Track the previous period's risky devices into the current gangs, and return one row per stage.

    Assigns risk tiers for the previous period, exports the orders of its medium- and high-risk devices, detects their
    gangs, and writes gang transitions and escapes. The current gangs are read from the output of
    :func:`current_period_run`, or detected first if that is missing. Reruns resume in the same way as that pipeline.
    """
    for name in _BOOKING_TABLES:
        conform_to_schema(
            name, spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_SCHEMAS[name]
        )
    store = OutputStore(spark, settings.output_dir)
    journal = RunJournal(
        store, settings, "period_evolution_run", EVOLUTION_STAGES, restart
    )
    job_args = spark, data_dir, replace(settings, output_dir=store.folder)

    def build_previous_gangs() -> PeriodGangs:
        journal.stage("previous_period_tiers", lambda: previous_period_tiers(*job_args))
        risky_devices_df = store.snapshot(
            "risky_device_list", settings.snapshot_date(PREVIOUS)
        ).read()
        load_risky_orders = partial(
            order_detail,
            spark,
            data_dir,
            settings.period(PREVIOUS),
            PREVIOUS,
            risky_devices_df,
        )
        orders_snapshot = store.snapshot(
            "risky_device_orders", settings.snapshot_date(PREVIOUS)
        )
        journal.stage(
            "risky_device_orders", lambda: orders_snapshot.write(load_risky_orders())
        )
        detail_df = orders_snapshot.read()
        return PeriodGangs.by_shared_entities(
            detail_df.filter(F.col("create_time").isNotNull()),
            explode_detail_tickets(detail_df),
        )

    def build_current_gangs() -> PeriodGangs:
        gangs_snapshot = store.snapshot("identity_gang_detection", settings.as_of)
        members_df = get_gang_devices(
            gangs_snapshot.read()
            if gangs_snapshot.exists()
            else identity_gang_detection(*job_args)
        )
        orders_and_tickets = load_orders_and_tickets(
            spark, data_dir, settings.period(CURRENT)
        )
        return PeriodGangs.by_communities(
            members_df.toDF("device_id", "community"), *orders_and_tickets
        )

    previous_gangs, current_gangs = run_concurrently_as_list(
        spark, build_previous_gangs, build_current_gangs
    )
    journal.stage(
        "gang_transitions",
        lambda: gang_transitions(*job_args, gangs=(previous_gangs, current_gangs)),
    )
    journal.stage(
        "escaped_gangs", lambda: escaped_gangs(*job_args, previous=previous_gangs)
    )
    return journal.entries()


class RunJournal:
    """Tracks which ``stages`` the run ``name`` has completed for its as-of date. ``restart`` discards saved progress.

    Each stage is tried up to ``max_attempts`` times, and every failure is recorded in the ``<name>_failures`` table.
    """

    def __init__(
        self,
        store: OutputStore,
        settings: Settings,
        name: str,
        stages: Sequence[str],
        restart: bool,
        max_attempts: int = 1,
    ) -> None:
        self._as_of = settings.as_of
        self._stages = stages
        self._attempts = max_attempts
        self._lock = Lock()
        self._table, self._failures = (
            store.snapshot(table_name, settings.as_of)
            for table_name in (name, f"{name}_failures")
        )
        completed_stages = (
            self._table.read().collect() if self._table.exists() and not restart else []
        )
        self._row_counts = {row.stage: row.row_cnt for row in completed_stages}

    def stage(self, name: str, run_stage: Callable[[], DataFrame]) -> None:
        """Call ``run_stage`` to write the stage's outputs and record its completion. Skip it if already completed."""
        if name in self._row_counts:
            log.info("stage %s had finished and is skipped", name)
            return
        for attempt in range(1, self._attempts + 1):
            try:
                row_count = run_stage().count()
                break
            except Exception as error:
                self._report_failure(name, attempt, error)
                if attempt == self._attempts:
                    raise
        with self._lock:
            self._row_counts[name] = row_count
            self._table.write(self.entries())

    def _report_failure(self, stage: str, attempt: int, error: Exception) -> None:
        log.error(
            "attempt %d at stage %s of %s failed: %r",
            attempt,
            stage,
            self._as_of,
            error,
        )
        row = (stage, attempt, str(error))
        schema = "stage string, attempt int, error string"
        failure_df = create_small_df(self._table.spark, [row], schema)
        with self._lock:
            self._failures.write(
                self._failures.read().union(failure_df)
                if self._failures.exists()
                else failure_df
            )

    def entries(self) -> DataFrame:
        """Return one row per completed stage, with the row count of its output."""
        rows = [
            (name, stage_no, self._as_of, self._row_counts[name])
            for stage_no, name in enumerate(self._stages, 1)
            if name in self._row_counts
        ]
        return create_small_df(
            self._table.spark,
            rows,
            "stage string, stage_no int, snapshot_date date, row_cnt bigint",
        )
