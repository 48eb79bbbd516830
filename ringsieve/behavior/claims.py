"""Per-device features of paid and unpaid compensation claims. Rejected and immediate claims indicate probing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.columns import seconds_between
from ringsieve.operators.joins import tiled_join
from ringsieve.operators.ordering import exact_quantile
from ringsieve.session import spool
from ringsieve.settings import DEFAULT_SETTINGS, Period, Settings
from ringsieve.sources.bookings import COMPENSATION_PAID_STATUS, prepare_orders
from ringsieve.sources.schemas import MONEY

LARGE_PAYOUT_THRESHOLD = 500

# Claim statuses to count, keyed by the prefix of their count column.
CLAIM_STATUSES = {
    "paid": COMPENSATION_PAID_STATUS,
    "pending": "auditing",
    "rejected": "rejected",
}


def device_claim_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    window_days: int = 30,
) -> DataFrame:
    """Aggregate recent claims per device: rejection rate, order-to-claim delay and payout statistics.

    A claim counts once for each device sharing its order key. Delay is measured from that device's first such order.
    """
    snapshots = spark.read.parquet(f"{data_dir}/compensations.parquet")
    claims = spool(
        snapshots.filter(F.col("dt") == snapshots.agg(F.max("dt")).scalar())
        .filter(
            Period.before(settings.as_of, window_days, 0).contains("create_time")
            & F.col("order_no").isNotNull()
        )
        .distinct()
        .select("order_no", "compensation_status", "create_time", "total_amount")
        .toDF("order_key", "status", "claim_time", "amount")
    )
    claimed_orders = spool(
        prepare_orders(spark.read.parquet(f"{data_dir}/raw_orders.parquet"))
        .groupBy("order_key", "device_id")
        .agg(F.min("create_time").alias("order_time"))
        .join(claims, "order_key", "left_semi")
    )
    payout = F.when(F.col("status") == COMPENSATION_PAID_STATUS, F.col("amount")).alias(
        "payout"
    )
    delay = seconds_between("order_time", "claim_time").alias("delay")
    device_claims = spool(
        tiled_join(claims, claimed_orders, "order_key").select(
            "device_id", "order_key", "status", delay, payout
        )
    )

    amount = F.col("payout").cast("double")
    profile = device_claims.groupBy("device_id").agg(
        F.count("*").alias("claim_cnt"),
        F.count_distinct("order_key").alias("claimed_order_cnt"),
        *(
            F.count_if(F.col("status") == status).alias(f"{name}_cnt")
            for name, status in CLAIM_STATUSES.items()
        ),
        (
            F.count_if(F.col("status") == CLAIM_STATUSES["rejected"]) / F.count("*")
        ).alias("reject_rate"),
        F.min("delay").alias("min_delay_sec"),
        F.avg("delay").alias("avg_delay_sec"),
        F.coalesce(F.sum("payout"), F.lit(0)).cast(MONEY).alias("amount_sum"),
        F.max("payout").alias("amount_max"),
        F.avg(amount).alias("amount_avg"),
        F.stddev_samp(amount).alias("amount_std"),
        F.count_if(F.col("payout") > LARGE_PAYOUT_THRESHOLD).alias("large_cnt"),
    )
    amounts = device_claims.select("device_id", amount.alias("amount"))
    for name, quantile in (("amount_median", 0.5), ("amount_p90", 0.9)):
        profile = profile.join(
            exact_quantile(amounts, ["device_id"], "amount", quantile, name),
            "device_id",
            "left",
        )
    return profile.select(*profile.drop("large_cnt").columns, "large_cnt")
