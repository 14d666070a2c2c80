"""Payments against the settlement records of the payment providers and the rides they paid for."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import expressions as X
from fareway.plans.marts import REVENUE, successful_payments, trip_context, valid_boardings

KEYS = ["franchise_id", "revenue_date", "currency"]
MEASURES = {"collected_payments": "bigint", "collected_revenue": REVENUE, "settled_payments": "bigint", "settled_amount": REVENUE,
            "unclaimed_transactions": "bigint", "unclaimed_amount": REVENUE}


def _entries(rows: DataFrame, count: str, amount: str) -> DataFrame:
    """Ledger rows (keys and ``amount``) summed under two of the measures; the others are 0."""
    sums = {count: F.count(F.lit(1)), amount: X.money_sum()}
    return (rows.groupBy(*KEYS).agg(*(total.alias(m) for m, total in sums.items()))
            .select(*KEYS, *(F.col(m) if m in sums else F.lit(0).cast(t).alias(m) for m, t in MEASURES.items())))


def payment_reconciliation(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Collected against settled money per franchise, day and currency.

    Both sides match one to one: a settled transaction goes to the collected payment that names it in the same
    currency, the one with the smallest id if several do.  What no payment claims is reported on its own day, without
    a franchise.  The claims are reduced to a row per transaction before the join, so neither side can fan out.
    """
    def currency() -> Column:
        return X.normalize_label("currency", X.DEFAULT_CURRENCY, upper=True)

    collected = successful_payments(payments).select(
        "id", "financial_transaction_id", X.zero_uuid_to_null("franchise_id").alias("franchise_id"),
        X.business_date().alias("revenue_date"), currency().alias("currency"), "amount")
    claims = (collected.where("financial_transaction_id is not null").groupBy("financial_transaction_id", "currency")
              .agg(F.min(F.struct("id", "franchise_id", "revenue_date")).alias("payment")))
    settled = settlements.where(X.normalize_label("status") == "settled").select(
        "financial_transaction_id", currency().alias("currency"), "amount",
        F.to_date(F.coalesce("settled_at", "version_ts")).alias("settled_on"))
    matched = settled.join(claims, ["financial_transaction_id", "currency"], "left")
    claimed = F.col("payment").isNotNull()
    found = matched.select(F.col("payment.franchise_id").alias("franchise_id"),
                           F.when(claimed, F.col("payment.revenue_date")).otherwise(F.col("settled_on")).alias("revenue_date"),
                           "currency", "amount", claimed.alias("claimed"))
    ledger = (_entries(collected, "collected_payments", "collected_revenue")
              .unionByName(_entries(found.where("claimed"), "settled_payments", "settled_amount"))
              .unionByName(_entries(found.where("not claimed"), "unclaimed_transactions", "unclaimed_amount")))
    total = ledger.groupBy(*KEYS).agg(*(F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()))
    measures = list(MEASURES)
    return total.select(*KEYS, *measures[:4], (F.col("collected_revenue") - F.col("settled_amount")).cast(REVENUE).alias("difference"), *measures[4:])


def allocate_revenue_to_routes(payments: DataFrame, boardings: DataFrame, trips: DataFrame) -> DataFrame:
    """Collected money per day, route and currency, each payment split over the rides it paid for.

    Shares are whole cents that differ by one at most; the larger ones go to the smallest boarding ids.  Rides on
    unknown trips, and payments without a ride, count under no route on the payment's day, so that the total per
    currency is the money collected.
    """
    paid = successful_payments(payments).select(
        F.col("id").alias("payment"), F.coalesce("currency", F.lit(X.DEFAULT_CURRENCY)).alias("currency"),
        X.business_date().alias("revenue_date"), F.coalesce((F.col("amount") * 100).cast("long"), F.lit(0)).alias("cents"))
    rides = (valid_boardings(boardings).where(X.is_real_id("payment_txn_id"))
             .select(F.col("payment_txn_id").alias("payment"), F.col("id").alias("boarding"), "trip_id"))
    of_payment = Window.partitionBy("payment")
    shares = (paid.join(rides, "payment", "left")
              .withColumn("rides", F.greatest(F.count("boarding").over(of_payment), F.lit(1)))
              .withColumn("place", F.row_number().over(of_payment.orderBy("boarding")))
              .withColumn("left_over", F.pmod("cents", "rides"))
              .withColumn("share", F.expr("(cents - left_over) div rides") + (F.col("place") <= F.col("left_over")).cast("long")))
    # Summed per trip first: payments without a ride would otherwise all meet on the missing trip id.
    per_trip = (shares.groupBy("trip_id", "revenue_date", "currency")
                .agg(F.count("boarding").alias("boardings"), F.sum(F.col("share").cast("decimal(18,0)")).alias("cents")))
    known = trip_context(trips).select("trip_id", "route_id", "trip_date")
    return (per_trip.join(known, "trip_id", "left")
            .groupBy(F.coalesce("trip_date", "revenue_date").alias("service_date"), "route_id", "currency")
            .agg(F.sum("boardings").alias("paid_boardings"),
                 (F.sum("cents") * F.lit(Decimal("0.01"))).cast(REVENUE).alias("allocated_revenue")))
