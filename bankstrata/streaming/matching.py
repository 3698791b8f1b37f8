"""Stream-stream join of loans and credit records."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.functions.dates import ntz_to_timestamp
from bankstrata.functions.money import debt_income_ratio, finite_or_null
from bankstrata.operators.skew import (
    explode_salts,
    get_salt_count,
    find_hot_keys,
    assign_salt,
)
from bankstrata.sources.filesystem import Folder
from bankstrata.streaming.runner import catch_up

MATCH_WINDOW = timedelta(days=30)

# For each join side ("loan" and "credit"), the number of salt buckets per hot customer ID.
SaltPlan = Mapping[str, Mapping[str, int]]

_SALT_PLAN_FILE = "lanes.json"


def build_salt_plan(past_loans_df: DataFrame, past_credits_df: DataFrame) -> SaltPlan:
    """Choose salt bucket counts for customers with too many historical rows on a join side for one task.

    Each side is replicated across the other's salts, so only a skewed side is salted. A customer that
    is a hot key on both sides gets the square root of the bucket count on each.
    """
    salt_count = get_salt_count(past_loans_df.sparkSession)
    hot_keys = {
        "loan": find_hot_keys(past_loans_df, "customer_id"),
        "credit": find_hot_keys(past_credits_df, "customer_id"),
    }
    shared_hot_keys = set(hot_keys["loan"]) & set(hot_keys["credit"])
    return {
        side: {
            key: math.isqrt(salt_count) if key in shared_hot_keys else salt_count
            for key in customer_ids
        }
        for side, customer_ids in hot_keys.items()
    }


def match_loans_to_credits(
    loans_df: DataFrame,
    credits_df: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    lanes: SaltPlan | None = None,
    watermark_delay: timedelta | None = timedelta(days=7),
) -> DataFrame:
    """Join each loan to its borrower's credit records that landed within 30 days of it, and append the matches.

    Both streams carry archive rows ordered by ``landed_at``, up to ``watermark_delay`` late. That lets the
    join evict state that can no longer match; a row that arrives even later raises ``LateDataError``.
    With None, rows may arrive in any order and state is never evicted.

    ``lanes`` (see ``build_salt_plan``) salts hot customer IDs to spread their state across tasks. The plan from
    the first run is saved with the checkpoint, because rows in the state store must keep their salts.
    """
    spark = loans_df.sparkSession
    plan = _get_or_store_salt_plan(spark, checkpoint_dir, lanes or {})
    id_columns = ["loan_id", "customer_id"]
    debts_df = loans_df.select(*id_columns, "monthly_debt", "landed_at").dropna(
        subset=id_columns
    )
    scores_df = credits_df.select(
        "customer_id", "credit_score", "annual_income", "landed_at"
    ).dropna(subset="customer_id")

    join_conditions = [
        *[
            F.col(f"loan.{key}") == F.col(f"credit.{key}")
            for key in ("customer_id", "loan_lane", "credit_lane")
        ],
        _within_window("landed_at", MATCH_WINDOW),
        # The event-time bound enables state eviction. The extra day allows for 23-hour days at DST transitions.
        _within_window("event_time", MATCH_WINDOW + timedelta(days=1)),
    ]
    matches_df = (
        _with_salt(
            _with_event_time(debts_df, watermark_delay),
            plan,
            "loan",
            other_side="credit",
        )
        .join(
            _with_salt(
                _with_event_time(scores_df, watermark_delay),
                plan,
                "credit",
                other_side="loan",
            ),
            join_conditions,
        )
        .select(
            "loan_id",
            "loan.customer_id",
            F.col("loan.landed_at").alias("loan_landed"),
            F.col("credit.landed_at").alias("credit_landed"),
            "credit_score",
            debt_income_ratio(
                finite_or_null("monthly_debt"), finite_or_null("annual_income")
            ).alias("debt_income_ratio"),
        )
    )
    catch_up(
        spark,
        matches_df.writeStream.format("parquet").option("path", table_dir),
        checkpoint_dir,
    )
    return spark.read.schema(matches_df.schema).parquet(table_dir)


def _with_event_time(df: DataFrame, watermark_delay: timedelta | None) -> DataFrame:
    events_df = df.withColumn("event_time", ntz_to_timestamp("landed_at"))
    if watermark_delay is None:
        return events_df
    return events_df.withWatermark(
        "event_time", f"{int(watermark_delay.total_seconds()) + 1} seconds"
    )


def _with_salt(df: DataFrame, plan: SaltPlan, side: str, other_side: str) -> DataFrame:
    salted_df = df.withColumn(
        f"{side}_lane", assign_salt(df, _salt_bucket_count(plan.get(side, {})))
    )
    return salted_df.withColumn(
        f"{other_side}_lane",
        explode_salts(_salt_bucket_count(plan.get(other_side, {}))),
    ).alias(side)


def _salt_bucket_count(salt_counts: Mapping[str, int]) -> Column:
    cases = [
        F.when(
            F.col("customer_id").isin(
                [key for key in salt_counts if salt_counts[key] == count]
            ),
            count,
        )
        for count in sorted(set(salt_counts.values()))
    ]
    return F.coalesce(*cases, F.lit(1))


def _within_window(time_column: str, window: timedelta) -> Column:
    loan_time = F.col(f"loan.{time_column}")
    return F.col(f"credit.{time_column}").between(
        loan_time - window, loan_time + window
    )


def _get_or_store_salt_plan(
    spark: SparkSession, checkpoint_dir: str, plan: SaltPlan
) -> SaltPlan:
    folder = Folder(spark, checkpoint_dir)
    if not folder.matching(_SALT_PLAN_FILE):
        folder.write_text(_SALT_PLAN_FILE, json.dumps(plan))
    return json.loads(folder.read_text(_SALT_PLAN_FILE))
