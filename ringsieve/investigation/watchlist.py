"""Match orders against a manually maintained watchlist of the company's internal IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.columns import WHITESPACE_CHARS, cleaned
from ringsieve.gangs.identity import load_identity_graph
from ringsieve.operators.joins import lookup
from ringsieve.operators.ordering import collect_smallest_values
from ringsieve.session import materialize
from ringsieve.settings import DEFAULT_SETTINGS, Settings
from ringsieve.sources.bookings import prepare_orders
from ringsieve.sources.schemas import MONEY

# Header value that is repeated among the data rows of the source spreadsheet.
WATCHLIST_HEADER = "ip1"
NO_COMMUNITY = "-1"
MAX_LISTED_NAMES = 3


def watchlist_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find orders placed from watchlisted internal IP addresses, by exact or wildcard match."""
    raw_orders = spark.read.parquet(f"{data_dir}/raw_orders.parquet")
    watchlist = spark.read.parquet(f"{data_dir}/ip_watchlist.parquet")
    # Few orders match, so deduplicate after the join rather than before it.
    return match_addresses(raw_orders, watchlist).distinct()


def match_addresses(raw_orders: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the batch or streaming order rows that have a ``create_time`` and a watchlisted IP address.

    An entry containing ``x`` is a wildcard that matches on its first two octets. Exact entries take precedence
    over wildcards, and earlier entries over later ones. Both use equi-joins, on the IP and its network prefix.
    """
    entries = watchlist.withColumn("ip", F.btrim("ip", F.lit(WHITESPACE_CHARS)))
    entries = entries.filter(~F.col("ip").rlike(rf"(?i)\A(?:{WATCHLIST_HEADER})?\z"))
    is_wildcard = F.col("ip").rlike("[xX]")
    network_prefix = F.substring_index("ip", ".", 2)
    first_entry = F.min(F.struct("entry_no", "entry_name"))
    exact_entries = (
        entries.filter(~is_wildcard).groupBy("ip").agg(first_entry.alias("exact"))
    )
    wildcard_entries = (
        entries.filter(is_wildcard)
        .groupBy(network_prefix.alias("network"))
        .agg(first_entry.alias("wildcard"))
    )

    orders = (
        prepare_orders(raw_orders)
        .withColumn("ip", cleaned("ip"))
        .filter(F.col("create_time").isNotNull() & F.col("ip").isNotNull())
        .withColumn("network", F.nullif(network_prefix, "ip"))
    )
    return (
        lookup(
            lookup(orders, exact_entries, "ip"),
            wildcard_entries,
            "network",
            spread_by="order_no",
        )
        .withColumn("entry", F.coalesce("exact", "wildcard"))
        .filter(F.col("entry").isNotNull())
        .select(
            "order_no",
            "device_id",
            "ip",
            F.when(F.col("exact").isNull(), "wildcard")
            .otherwise("exact")
            .alias("match_kind"),
            "entry.*",
            "create_time",
            "order_amount",
            F.col("refund_apply_time").isNotNull().alias("has_refund"),
        )
    )


def watchlist_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate watchlist matches overall, per community and per device, with each group's first entry names."""
    communities = load_identity_graph(spark, data_dir, settings).communities
    matches = materialize(
        lookup(watchlist_matches(spark, data_dir), communities, "device_id")
    )

    group_keys = ["level_name", "group_id"]
    matches_by_level = (
        matches.fillna(NO_COMMUNITY, "community")
        .withColumns({"total": F.lit("all"), "device": F.col("device_id")})
        .unpivot(
            matches.drop("community").columns,
            ["total", "community", "device"],
            *group_keys,
        )
    )
    entry_names = collect_smallest_values(
        matches_by_level.select(*group_keys, "entry_name").distinct(),
        group_keys,
        "entry_name",
        MAX_LISTED_NAMES,
        "entry_names",
    )
    return (
        matches_by_level.groupBy(group_keys)
        .agg(
            F.count("*").alias("order_cnt"),
            F.count_distinct("device_id").alias("device_cnt"),
            F.count_distinct("ip").alias("ip_cnt"),
            F.count_if("has_refund").alias("refund_cnt"),
            F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("amount"),
            F.min("create_time").alias("first_time"),
            F.max("create_time").alias("last_time"),
        )
        .join(entry_names, group_keys)
    )
