"""Detect the previous period's gangs from shared rare entities and track them into the current period.

An *entity* is an address, account, passenger card or passenger mobile. Orders without a creation time are excluded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.extracts.profile import load_screened_profile
from ringsieve.gangs.fingerprints import HABIT_WEIGHTS, Habits
from ringsieve.gangs.identity import load_identity_graph
from ringsieve.operators.components import find_components_with_min_size
from ringsieve.operators.joins import lookup, bloom_prefilter
from ringsieve.operators.ordering import collect_smallest_values
from ringsieve.operators.similarity import PAIR, WeightedSets
from ringsieve.session import materialize, run_concurrently_as_list
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS, PREVIOUS, Period, Settings
from ringsieve.sources.bookings import (
    ENTITY_KEY,
    extract_order_entities,
    prepare_orders,
    prepare_tickets,
)
from ringsieve.sources.schemas import MONEY
from ringsieve.sources.store import OutputStore

TRANSITION_TYPES = ("continued", "reskinned", "pivoted", "weak")
MAX_ENTITY_DEVICES = 20
MIN_SHARED_ENTITIES = 2
MIN_GANG_DEVICES = 3
MIN_ENTITY_JACCARD = 0.02
MIN_SURVIVAL_RATE = 0.05

# Gang ID prefixes that prevent collisions across periods and sort the previous period's gang first in every pair.
_EARLIER, _LATER = "0", "1"


@dataclass(frozen=True)
class PeriodGangs:
    """A period's gang members (``gang``, ``device_id``), timestamped order rows (duplicates allowed) and tickets."""

    members: DataFrame
    rows: DataFrame
    tickets: DataFrame

    @classmethod
    def by_shared_entities(cls, rows: DataFrame, tickets: DataFrame) -> PeriodGangs:
        """Detect gangs from the entities shared across orders, for a period that has no identity graph."""
        gangs = _group_pairs_into_gangs(_build_device_pairs(rows, tickets))
        return cls(
            materialize(gangs.select(F.col("prev_gang").alias("gang"), "device_id")),
            rows,
            tickets,
        )

    @classmethod
    def by_communities(
        cls, communities: DataFrame, rows: DataFrame, tickets: DataFrame
    ) -> PeriodGangs:
        """Build gangs from the communities that have at least three devices."""
        large_communities = (
            communities.groupBy("community")
            .count()
            .filter(F.col("count") >= MIN_GANG_DEVICES)
        )
        members = lookup(communities, large_communities, "community", "left_semi")
        return cls(
            materialize(
                members.select(
                    F.col("community").cast("string").alias("gang"), "device_id"
                )
            ),
            rows,
            tickets,
        )

    def member_bookings(self) -> tuple[DataFrame, DataFrame]:
        """Return the members' order rows and tickets, Bloom-filtered to avoid a shuffle (false positives possible)."""
        rows = bloom_prefilter(self.rows, self.members, "device_id")
        return rows, bloom_prefilter(self.tickets, rows, "order_key")


def load_orders_and_tickets(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Load a period's order rows and tickets, dropping order rows with a null creation time."""
    rows = prepare_orders(spark.read.parquet(f"{data_dir}/raw_orders.parquet"), period)
    tickets = prepare_tickets(spark.read.parquet(f"{data_dir}/tickets.parquet"), period)
    return rows.filter(F.col("create_time").isNotNull()), tickets


def shared_entity_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the device pairs that shared at least two addresses, accounts, cards or mobiles in the previous period.

    Entities used by more than 20 devices are treated as public infrastructure and excluded.
    """
    return _build_device_pairs(
        *load_orders_and_tickets(spark, data_dir, settings.period(PREVIOUS))
    )


def _build_device_pairs(rows: DataFrame, tickets: DataFrame) -> DataFrame:
    entities = extract_order_entities(rows, tickets, "device_id").distinct()
    # Collecting limit + 1 devices per entity is enough to detect the entities that exceed the limit.
    return (
        collect_smallest_values(
            entities, ENTITY_KEY, "device_id", MAX_ENTITY_DEVICES + 1, "devices"
        )
        .filter(F.size("devices").between(2, MAX_ENTITY_DEVICES))
        .select("devices", F.posexplode("devices").alias("place", "device_a"))
        .select(
            "device_a",
            F.explode(F.slice("devices", F.col("place") + 2, F.size("devices"))).alias(
                "device_b"
            ),
        )
        .groupBy("device_a", "device_b")
        .agg(F.count("*").alias("shared_cnt"))
        .filter(F.col("shared_cnt") >= MIN_SHARED_ENTITIES)
    )


def shared_entity_gangs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the previous period's gangs as connected components of the device pairs, keyed by minimum device ID."""
    return _group_pairs_into_gangs(shared_entity_pairs(spark, data_dir, settings))


def _group_pairs_into_gangs(pairs: DataFrame) -> DataFrame:
    edges = pairs.select("device_a", "device_b").toDF("src", "dst")
    return find_components_with_min_size(edges, MIN_GANG_DEVICES).toDF(
        "device_id", "prev_gang", "gang_size"
    )


def gang_transitions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    transition: str | None = None,
    gangs: tuple[PeriodGangs, PeriodGangs] | None = None,
) -> DataFrame:
    """Match the previous period's gangs to the current period's and classify each transition.

    Writes all transitions by descending similarity, the previous gangs' members and the device survival rate.
    ``transition`` filters the returned rows to one type. ``gangs`` overrides the gangs of both periods.
    """
    if transition not in (None, *TRANSITION_TYPES):
        raise ValueError(
            f"transition must be one of {', '.join(TRANSITION_TYPES)}, not {transition!r}"
        )
    previous, current = gangs or _build_period_gangs(spark, data_dir, settings)
    store = OutputStore(spark, settings.output_dir)

    def write_transitions() -> DataFrame:
        sort_order = (
            F.desc("fp_similarity"),
            F.desc("entity_jaccard"),
            "prev_gang",
            "cur_gang",
        )
        transitions = match_gangs(previous, current).orderBy(*sort_order)
        return store.snapshot("gang_transitions", settings.as_of).write(transitions)

    stored_transitions, *_ = run_concurrently_as_list(
        spark,
        write_transitions,
        lambda: store.snapshot(
            "previous_gang_members", settings.snapshot_date(PREVIOUS)
        ).write(previous.members),
        lambda: store.report(
            settings.as_of,
            {"device_survival": _compute_device_survival(previous.rows, current.rows)},
        ),
    )
    return (
        stored_transitions.filter(F.col("transition") == transition)
        if transition
        else stored_transitions
    )


def _build_period_gangs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    profile: DataFrame | None = None,
) -> list[PeriodGangs]:
    prev_bookings, cur_bookings = (
        load_orders_and_tickets(spark, data_dir, settings.period(name))
        for name in (PREVIOUS, CURRENT)
    )
    return run_concurrently_as_list(
        spark,
        lambda: PeriodGangs.by_shared_entities(*prev_bookings),
        lambda: PeriodGangs.by_communities(
            load_identity_graph(spark, data_dir, settings, profile).communities,
            *cur_bookings,
        ),
    )


def match_gangs(previous: PeriodGangs, current: PeriodGangs) -> DataFrame:
    """Return the previous/current gang pairs that overlap in entities or devices, with scores and transition type."""
    spark = previous.members.sparkSession
    prev_sizes = previous.members.groupBy("gang").count().toDF("prev_gang", "prev_devs")
    cur_sizes = current.members.groupBy("gang").count().toDF("cur_gang", "cur_devs")
    device_overlap = (
        previous.members.withColumnRenamed("gang", "prev_gang")
        .join(current.members.withColumnRenamed("gang", "cur_gang"), "device_id")
        .groupBy("prev_gang", "cur_gang")
        .agg(F.count("*").alias("dev_survive"))
    )
    survival_rate = F.col("dev_survive") / F.col("prev_devs")
    device_candidates = (
        lookup(device_overlap, prev_sizes, "prev_gang")
        .filter(survival_rate >= MIN_SURVIVAL_RATE)
        .select(
            F.concat(F.lit(_EARLIER), "prev_gang"), F.concat(F.lit(_LATER), "cur_gang")
        )
        .toDF(*PAIR)
    )

    entity_sets = WeightedSets(
        _union_member_sets(previous, current, _extract_entity_elements), {"entity": 1.0}
    )
    entity_matches, device_matches = run_concurrently_as_list(
        spark,
        lambda: entity_sets.similar_pairs(
            MIN_ENTITY_JACCARD, is_left=F.col("owner") < _LATER
        ),
        lambda: entity_sets.measure(materialize(device_candidates)),
    )
    pairs = materialize(
        entity_matches.unionByName(device_matches)
        .select(*PAIR, F.col("similarity").alias("entity_jaccard"))
        .withColumns(
            {
                "prev_gang": F.substr("owner_a", F.lit(2)),
                "cur_gang": F.substr("owner_b", F.lit(2)),
            }
        )
        .distinct()
    )

    def filter_to_matched(period_gangs: PeriodGangs, gang_col: str) -> PeriodGangs:
        gang_ids = pairs.select(F.col(gang_col).alias("gang")).distinct()
        return replace(
            period_gangs,
            members=lookup(period_gangs.members, gang_ids, "gang", "left_semi"),
        )

    behavior_elements = _union_member_sets(
        filter_to_matched(previous, "prev_gang"),
        filter_to_matched(current, "cur_gang"),
        _extract_behavior_elements,
    )
    scored_pairs = (
        pairs.join(
            WeightedSets(behavior_elements, HABIT_WEIGHTS).measure(pairs.select(PAIR)),
            PAIR,
        )
        .join(device_overlap, ["prev_gang", "cur_gang"], "left")
        .fillna(0, "dev_survive")
    )
    return (
        lookup(lookup(scored_pairs, prev_sizes, "prev_gang"), cur_sizes, "cur_gang")
        .select(
            "prev_gang",
            "cur_gang",
            "prev_devs",
            "cur_devs",
            "dev_survive",
            survival_rate.alias("dev_survive_ratio"),
            "entity_jaccard",
            F.col("similarity").alias("fp_similarity"),
        )
        .withColumn("transition", classify_transition())
    )


def classify_transition() -> Column:
    """Classify a gang pair by whether its identities and behavior match across periods.

    Returns *continued* if both match, *reskinned* for behavior only, *pivoted* for identities only, else *weak*.
    """

    def meets_threshold(score_col: str, threshold: float) -> Column:
        # The inner rounding removes floating-point noise so that exact halves round up.
        return F.round(F.round(score_col, 9), 3) >= threshold

    same_identities = meets_threshold("entity_jaccard", 0.15) | meets_threshold(
        "dev_survive_ratio", 0.3
    )
    same_behavior = meets_threshold("fp_similarity", 0.25)
    return (
        F.when(same_identities & same_behavior, "continued")
        .when(same_behavior, "reskinned")
        .when(same_identities, "pivoted")
        .otherwise("weak")
    )


def _union_member_sets(
    previous: PeriodGangs,
    current: PeriodGangs,
    extract_elements: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Build the element set of every gang in both periods as the union of its devices' sets."""

    def build_gang_sets(prefix: str, period_gangs: PeriodGangs) -> DataFrame:
        member_elements = lookup(
            extract_elements(*period_gangs.member_bookings()),
            period_gangs.members,
            "device_id",
            "inner",
        )
        return materialize(
            member_elements.select(
                F.concat(F.lit(prefix), "gang").alias("owner"), "kind", "element"
            ).distinct()
        )

    spark = previous.members.sparkSession
    prev_sets, cur_sets = run_concurrently_as_list(
        spark,
        partial(build_gang_sets, _EARLIER, previous),
        partial(build_gang_sets, _LATER, current),
    )
    return prev_sets.unionByName(cur_sets)


def _extract_entity_elements(rows: DataFrame, tickets: DataFrame) -> DataFrame:
    entities = extract_order_entities(rows, tickets, "device_id")
    return entities.select(
        "device_id",
        F.lit("entity").alias("kind"),
        F.concat_ws(":", *ENTITY_KEY).alias("element"),
    )


def _extract_behavior_elements(rows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Extract route pairs, price levels and flights. Single-order devices have no pair and fall back to their route."""
    habits = Habits.of(rows, tickets)
    return (
        lookup(habits.elements, habits.order_counts, "device_id")
        .filter((F.col("kind") != "route") | (F.col("order_cnt") == 1))
        .replace("route_pair", "route", "kind")
    )


def transition_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the devices on both sides of every gang transition, with their totals from that period's profile.

    Totals default to 0 for devices missing from the profile.
    """
    profiles = {
        PREVIOUS: load_screened_profile(spark, data_dir, settings, PREVIOUS),
        CURRENT: materialize(load_screened_profile(spark, data_dir, settings)),
    }
    previous, current = _build_period_gangs(
        spark, data_dir, settings, profiles[CURRENT]
    )
    members = {PREVIOUS: previous.members, CURRENT: current.members}
    transitions = materialize(
        match_gangs(previous, current).select("prev_gang", "cur_gang")
    )

    def build_member_totals(side: str, other_side: str) -> DataFrame:
        devices = (
            members[side]
            .withColumnRenamed("gang", f"{side}_gang")
            .join(
                members[other_side].withColumnRenamed("gang", "other_gang"),
                "device_id",
                "left",
            )
            .join(profiles[side], "device_id", "left")
        )
        return lookup(devices, transitions, f"{side}_gang", "inner").select(
            "prev_gang",
            "cur_gang",
            F.lit(side).alias("side"),
            "device_id",
            F.col("other_gang")
            .eqNullSafe(F.col(f"{other_side}_gang"))
            .alias("on_both_sides"),
            F.coalesce("flight_total_order_cnt", F.lit(0)).alias("order_cnt"),
            F.coalesce("flight_refund_order_cnt", F.lit(0)).alias("refund_cnt"),
            F.coalesce("flight_comp_total_amount", F.lit(0))
            .cast(MONEY)
            .alias("comp_amount"),
        )

    return build_member_totals(PREVIOUS, CURRENT).unionByName(
        build_member_totals(CURRENT, PREVIOUS)
    )


def escaped_gangs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    previous: PeriodGangs | None = None,
) -> DataFrame:
    """Write the previous period's gangs with now-inactive devices, flagging if those devices' entities are in use."""
    previous = previous or PeriodGangs.by_shared_entities(
        *load_orders_and_tickets(spark, data_dir, settings.period(PREVIOUS))
    )
    rows, tickets = load_orders_and_tickets(spark, data_dir, settings.period(CURRENT))

    active_devices = rows.select(
        "device_id", F.lit(True).alias("is_present")
    ).distinct()
    members = materialize(previous.members.join(active_devices, "device_id", "left"))
    is_inactive = F.col("is_present").isNull()
    inactive_subset = replace(previous, members=members.filter(is_inactive))
    prev_entities = extract_order_entities(
        *inactive_subset.member_bookings(), "device_id"
    )
    prev_entities = materialize(
        lookup(prev_entities, inactive_subset.members, "device_id", "left_semi")
    )
    cur_entities = (
        bloom_prefilter(
            extract_order_entities(rows, tickets, "device_id"),
            prev_entities,
            "entity_value",
        )
        .select(ENTITY_KEY)
        .distinct()
    )
    reused_entities = lookup(prev_entities, cur_entities, ENTITY_KEY, "left_semi")
    escape_stats = (
        members.join(
            reused_entities.select(
                "device_id", F.lit(True).alias("is_alive")
            ).distinct(),
            "device_id",
            "left",
        )
        .groupBy(F.col("gang").alias("prev_gang"))
        .agg(
            F.count("*").alias("gang_size"),
            F.count_if(is_inactive).alias("escaped_devs"),
            (F.count_if(is_inactive) / F.count("*")).alias("escape_ratio"),
            (F.count("is_alive") > 0).alias("entities_still_alive"),
        )
        .filter(F.col("escaped_devs") > 0)
    )
    return (
        OutputStore(spark, settings.output_dir)
        .snapshot("escaped_gangs", settings.as_of)
        .write(escape_stats)
    )


def device_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute period-over-period device retention, the baseline for interpreting a gang's escape ratio."""
    (prev_orders, _), (cur_orders, _) = (
        load_orders_and_tickets(spark, data_dir, settings.period(name))
        for name in (PREVIOUS, CURRENT)
    )
    return _compute_device_survival(prev_orders, cur_orders)


def _compute_device_survival(
    prev_orders: DataFrame, cur_orders: DataFrame
) -> DataFrame:
    return (
        prev_orders.select("device_id", F.lit(True).alias("is_earlier"))
        .union(cur_orders.select("device_id", F.lit(False)))
        .groupBy("device_id")
        .agg(
            F.bool_or("is_earlier").alias("before"),
            F.bool_or(~F.col("is_earlier")).alias("after"),
        )
        .agg(
            F.count_if("before").alias("prev_device_cnt"),
            F.count_if("after").alias("cur_device_cnt"),
            F.count_if(F.col("before") & F.col("after")).alias("both_device_cnt"),
        )
        .withColumn("survival_rate", F.try_divide("both_device_cnt", "prev_device_cnt"))
    )
