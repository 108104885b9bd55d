"""Attribute orphan refunds, the largest cause of the revenue gap, to their original orders.

A refund with a mistyped order id is resolved by its canonical id. For other orphan refunds, an order is
a candidate if it was paid on or before the refund date and the refund is an integer percentage of its
refundable amount. Its likelihood is the product of four factors, estimated from refunds with a known order:

* order weight: 1 if the order system shows a refund that was never invoiced; otherwise the
  probability of an unrecorded refund given the order's consultation count;
* amount: the frequency of that refund percentage;
* delay: the frequency of that delay between payment and refund;
* currency: the frequency with which refund and order currencies match, or differ.

Thousands of orders share a list price, so refunds are never joined to individual candidates. Instead,
candidates are aggregated into pools, each holding a count, a total likelihood and its top N candidates.
The remaining factors are constant within a pool, so no other member can rank in a refund's top N.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.basics import coalesce_false, coalesce_zero
from careledger.functions.billing import canonical_id
from careledger.functions.desk import contact_level
from careledger.functions.money import sum_eur
from careledger.models.operations import consultations_per_order
from careledger.operators.joins import lookup_join, union_tables
from careledger.operators.ordered import top_n_per_key
from careledger.operators.totals import aggregate_window
from careledger.runtime.scratch import materialize
from careledger.sources.schemas import AMOUNT

# Evidence types: the reason an order qualifies as a candidate.
MISTYPED_ID = "mistyped_id"
UNINVOICED_REFUND = "uninvoiced_refund"
SHARE_OF_PRICE = "share_of_price"

# The only refund features the likelihood depends on. Refunds with identical features share one ranking.
_REFUND_FEATURE_COLUMNS = ["currency", "refund_amount", "dated", "is_backdated"]
_PRICE_KEYS = ["evidence", "refundable", "priced_in"]
_PRICE_PAID_DATE_KEYS = [*_PRICE_KEYS, "paid_date"]
_PRICE_REFUND_DATE_KEYS = [*_PRICE_KEYS, "dated", "is_backdated"]
_CANDIDATE_COLUMNS = [
    "order_id",
    "customer_id",
    "paid_date",
    "consultation_count",
    "evidence",
]
_SUM_COLUMNS = ["total", "candidate_count"]


def attribute_refunds(
    orders: DataFrame, invoices: DataFrame, consultations: DataFrame, per_refund: int
) -> DataFrame:
    """Rank the ``per_refund`` most likely orders for each distinct refund without a known order.

    ``probability`` is a candidate's likelihood normalized over all ``candidate_count`` candidates, assuming
    the true order is among them. A refund with no candidates yields one row with null candidate columns.
    """
    refunds = get_refund_events(invoices)
    profiles = materialize(
        order_profiles(orders, refunds, consultations), "order-profiles"
    )
    enriched_refunds = materialize(
        lookup_join(refunds, profiles, ["order_id"], spread_by=["dated"]), "refunds"
    )
    matched = enriched_refunds.filter(F.isnotnull("evidence"))
    orphans = (
        enriched_refunds.filter(F.isnull("evidence"))
        .groupBy(
            F.col("order_id").alias("stated_order_id"),
            "invoice_id",
            "invoice_date",
            "refund_date",
            *_REFUND_FEATURE_COLUMNS,
        )
        .agg(
            F.count("*").alias("event_count"), sum_eur("refund_eur").alias("refund_eur")
        )
        .withColumn("canonical_id", canonical_id("stated_order_id"))
    )
    id_lookup = profiles.groupBy(canonical_id("order_id").alias("canonical_id")).agg(
        F.min(F.struct(*_CANDIDATE_COLUMNS))
        .withField("evidence", F.lit(MISTYPED_ID))
        .alias("meant")
    )
    orphans = materialize(
        lookup_join(orphans, id_lookup, ["canonical_id"], spread_by=["dated"]),
        "orphan-refunds",
    )
    unmatched = orphans.filter(F.isnull("meant"))

    id_match_scores = {
        "candidate_rank": F.lit(1),
        "probability": F.lit(1.0),
        "candidate_count": F.lit(1),
    }
    corrected = (
        orphans.filter(F.isnotnull("meant"))
        .select("*", "meant.*")
        .withColumns(id_match_scores)
    )
    rankings = _rank_candidates(
        unmatched.select(*_REFUND_FEATURE_COLUMNS).distinct(),
        profiles,
        matched,
        per_refund,
    )
    return (
        lookup_join(
            unmatched, rankings, _REFUND_FEATURE_COLUMNS, spread_by=["stated_order_id"]
        )
        .unionByName(corrected)
        .select(
            "stated_order_id",
            "invoice_id",
            "invoice_date",
            "refund_date",
            "currency",
            "refund_amount",
            "event_count",
            "refund_eur",
            "candidate_rank",
            *_CANDIDATE_COLUMNS,
            "probability",
            "candidate_count",
        )
    )


def get_refund_events(invoices: DataFrame) -> DataFrame:
    """Return the refund events. Most are backdated to their invoice date, a strong signal for finding the order."""
    return invoices.filter(F.col("invoice_refund_amount") > 0).select(
        "order_id",
        "invoice_id",
        "invoice_date",
        F.col("invoice_refund_date").alias("refund_date"),
        F.col("invoice_currency").alias("currency"),
        F.col("invoice_refund_amount").alias("refund_amount"),
        F.col("invoice_refund_amount_eur").alias("refund_eur"),
        F.coalesce("invoice_date", "invoice_refund_date").alias("dated"),
        (
            F.isnull("invoice_refund_date")
            | coalesce_false(F.col("invoice_date") < F.col("invoice_refund_date"))
        ).alias("is_backdated"),
    )


def order_profiles(
    orders: DataFrame, refunds: DataFrame, consultations: DataFrame
) -> DataFrame:
    """Return one row per order id, with the amount that an additional refund event could reverse."""
    order_details = F.struct(
        "order_paid_date", "order_currency", "order_amount", "customer_id"
    )
    combined = union_tables(
        orders.select("order_id", order_details.alias("terms"), "order_refund_amount"),
        refunds.select("order_id", "refund_amount"),
        consultations_per_order(consultations),
    )
    order_totals = (
        combined.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.max("terms").alias("terms"),
            coalesce_zero(F.max("order_refund_amount")).alias("recorded"),
            coalesce_zero(F.sum("refund_amount")).alias("invoiced"),
            coalesce_zero(F.max("order_consultation_count")).alias(
                "consultation_count"
            ),
        )
        .filter(F.isnotnull("terms"))
    )
    has_uninvoiced_refund = F.col("recorded") > F.col("invoiced")
    refundable_price = F.when(
        F.col("terms.order_amount") > F.col("invoiced"), F.col("terms.order_amount")
    )
    return order_totals.select(
        "order_id",
        "terms.customer_id",
        F.col("terms.order_paid_date").alias("paid_date"),
        F.col("terms.order_currency").alias("priced_in"),
        F.col("terms.order_amount").alias("price"),
        "recorded",
        "invoiced",
        "consultation_count",
        F.when(has_uninvoiced_refund, UNINVOICED_REFUND)
        .otherwise(SHARE_OF_PRICE)
        .alias("evidence"),
        F.when(
            has_uninvoiced_refund, (F.col("recorded") - F.col("invoiced")).cast(AMOUNT)
        )
        .otherwise(refundable_price)
        .alias("refundable"),
    )


def compute_order_weights(profiles: DataFrame) -> DataFrame:
    """Return the eligible candidate orders, with the order weight factor in ``weight``."""
    profiles_with_level = profiles.withColumn(
        "level", contact_level("consultation_count")
    )
    is_refunded = F.col("invoiced") > 0
    global_window = aggregate_window()
    unrecorded_share = (F.sum("unrecorded").over(global_window) + 1) / (
        F.sum("refunded").over(global_window) + 2
    )
    rates = (
        profiles_with_level.groupBy("level")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_refunded).alias("refunded"),
            F.count_if(F.col("invoiced") > F.col("recorded")).alias("unrecorded"),
        )
        .select(
            "level",
            ((F.col("refunded") + 1) / (F.col("orders") + 2) * unrecorded_share).alias(
                "chance"
            ),
        )
    )
    weight = F.when(F.col("evidence") == UNINVOICED_REFUND, 1.0).otherwise(
        F.col("chance")
    )
    # Safe to broadcast: there are only four contact levels.
    return (
        profiles_with_level.dropna(subset=_PRICE_PAID_DATE_KEYS)
        .join(F.broadcast(rates), "level")
        .withColumn("weight", weight)
    )


def estimate_refund_percent_odds(matched_refunds: DataFrame) -> DataFrame:
    """Estimate the amount factor: the probability of each integer percentage per evidence type (200 rows)."""
    base_amounts = F.stack(
        F.lit(2), F.lit(UNINVOICED_REFUND), "recorded", F.lit(SHARE_OF_PRICE), "price"
    )
    observed = matched_refunds.select(
        "refund_amount", base_amounts.alias("evidence", "base")
    ).select(
        "evidence",
        F.round(F.try_divide(F.col("refund_amount") * 100, "base"))
        .try_cast("long")
        .alias("percent"),
        F.lit(1.0).alias("count"),
    )
    # The prior gives a full refund about the same weight as all partial refunds combined.
    prior = matched_refunds.sparkSession.range(1, 101, numPartitions=1).select(
        F.explode(F.lit([UNINVOICED_REFUND, SHARE_OF_PRICE])),
        "id",
        F.when(F.col("id") == 100, 1.0).otherwise(0.01),
    )
    grouped = (
        observed.filter(F.col("percent").between(1, 100))
        .union(prior)
        .groupBy("evidence", "percent")
    )
    probability = F.col("count") / F.sum("count").over(Window.partitionBy("evidence"))
    return grouped.agg(F.sum("count").alias("count")).select(
        "evidence", "percent", probability.alias("amount_odds")
    )


def count_refund_delays(matched_refunds: DataFrame) -> DataFrame:
    """Count refunds by ``is_backdated`` and days since payment, as input to the delay factor."""
    delay = F.datediff("dated", "paid_date").alias("delay")
    return matched_refunds.groupBy("is_backdated", delay).agg(
        F.count("*").alias("times_seen")
    )


def estimate_currency_mismatch_rate(matched_refunds: DataFrame) -> float:
    """Estimate the mismatch rate used by the currency factor, smoothed with a 1% prior."""
    is_mismatch = F.col("currency") != F.col("priced_in")
    return matched_refunds.agg(
        (F.count_if(is_mismatch) + 1) / (F.count(is_mismatch) + 100)
    ).first()[0]


def find_candidate_payment_days(
    refund_days: DataFrame, order_pools: DataFrame, delays: DataFrame, per_refund: int
) -> DataFrame:
    """Return the payment days that can rank in the top N per price and refund date, with totals over all days.

    The full set of date pairs only feeds numeric aggregates, so it is never sorted or materialized. Pairs are
    split into ``per_refund`` buckets. The best entries of the buckets would fill the top N, so any day that
    scores worse than all of them is pruned. If any bucket is empty, no days are pruned.
    """

    def join_payment_days(days: DataFrame, pools: DataFrame) -> DataFrame:
        # The date range bounds both the size of the broadcast and the rows per price on each side of the join.
        return (
            days.join(pools, _PRICE_KEYS)
            .withColumn("delay", F.datediff("dated", "paid_date"))
            .filter(F.col("delay") >= 0)
            .join(F.broadcast(delays), ["is_backdated", "delay"], "left")
            .withColumn(
                "delay_odds",
                coalesce_zero("times_seen") + 1 / (F.col("delay") + 1) ** 2,
            )
        )

    order_pools = order_pools.withColumn("least_cost", F.array_min("shortlist.cost"))
    cost = F.col("least_cost") * F.col("delay_odds")
    bounds = (
        join_payment_days(refund_days, order_pools)
        .groupBy(*_PRICE_REFUND_DATE_KEYS, (F.col("delay") % per_refund).alias("lane"))
        .agg(
            F.sum(F.col("total") * F.col("delay_odds")).alias("total"),
            F.sum("candidate_count").alias("candidate_count"),
            F.min(cost).alias("best"),
        )
        .groupBy(*_PRICE_REFUND_DATE_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            F.when(F.count("*") == per_refund, F.max("best")).alias("cutoff"),
        )
    )
    return join_payment_days(bounds, order_pools.drop(*_SUM_COLUMNS)).filter(
        F.isnull("cutoff") | (cost <= F.col("cutoff"))
    )


def _rank_candidates(
    features: DataFrame,
    profiles: DataFrame,
    matched_refunds: DataFrame,
    per_refund: int,
) -> DataFrame:
    """Rank orders by aggregating per price and payment date, then price and refund date, then refund features."""
    order_pools = materialize(
        _build_candidate_pools(compute_order_weights(profiles), per_refund),
        "order-pools",
    )
    matching_prices = materialize(
        features.join(
            _enumerate_refund_amounts(order_pools, matched_refunds), "refund_amount"
        ),
        "fitting-prices",
    )

    refund_days = matching_prices.select(*_PRICE_REFUND_DATE_KEYS).distinct()
    candidate_days = find_candidate_payment_days(
        refund_days, order_pools, count_refund_delays(matched_refunds), per_refund
    )
    refund_day_pools = candidate_days.groupBy(*_PRICE_REFUND_DATE_KEYS).agg(
        *[F.first(name).alias(name) for name in _SUM_COLUMNS],
        _merge_top_candidates(F.col("delay_odds"), per_refund),
    )
    mismatch_rate = estimate_currency_mismatch_rate(matched_refunds)
    factor = F.col("amount_odds") * F.when(
        F.col("currency") == F.col("priced_in"), 1 - mismatch_rate
    ).otherwise(mismatch_rate)
    pools = _merge_candidate_pools(
        matching_prices.join(refund_day_pools, _PRICE_REFUND_DATE_KEYS),
        _REFUND_FEATURE_COLUMNS,
        factor,
        per_refund,
    )
    return (
        pools.select("*", F.posexplode("shortlist").alias("place", "entry"))
        .select(
            *_REFUND_FEATURE_COLUMNS, "place", "total", "candidate_count", "entry.*"
        )
        .withColumns(
            {
                "candidate_rank": F.col("place") + 1,
                "probability": -F.col("cost") / F.col("total"),
            }
        )
        .drop("place", "cost", "total")
    )


def _build_candidate_pools(candidates: DataFrame, per_refund: int) -> DataFrame:
    """Build one pool per price and payment date. ``cost`` is the negated likelihood, so the best entry sorts first."""
    top_candidates = top_n_per_key(
        candidates,
        _PRICE_PAID_DATE_KEYS,
        [F.desc("weight"), "order_id"],
        per_refund,
        "place",
    )
    entry = F.struct((-F.col("weight")).alias("cost"), *_CANDIDATE_COLUMNS)
    shortlists = top_candidates.groupBy(*_PRICE_PAID_DATE_KEYS).agg(
        F.collect_list(entry).alias("shortlist")
    )
    aggregations = [
        F.sum("weight").alias("total"),
        F.count("*").alias("candidate_count"),
    ]
    return (
        candidates.groupBy(*_PRICE_PAID_DATE_KEYS)
        .agg(*aggregations)
        .join(shortlists, _PRICE_PAID_DATE_KEYS)
    )


def _merge_candidate_pools(
    pools: DataFrame, keys: list[str], factor: Column, per_refund: int
) -> DataFrame:
    """Scale each pool's likelihoods by ``factor`` and merge pools by key. Each key must have only a few pools."""
    return pools.groupBy(*keys).agg(
        F.sum(F.col("total") * factor).alias("total"),
        F.sum("candidate_count").alias("candidate_count"),
        _merge_top_candidates(factor, per_refund),
    )


def _merge_top_candidates(factor: Column, per_refund: int) -> Column:
    entries = F.transform(
        "shortlist", lambda entry: entry.withField("cost", entry["cost"] * factor)
    )
    return F.slice(
        F.sort_array(F.flatten(F.collect_list(entries))), 1, per_refund
    ).alias("shortlist")


def _enumerate_refund_amounts(
    pools: DataFrame, matched_refunds: DataFrame
) -> DataFrame:
    """List every integer percentage of each refundable amount, rounded up and down to cents, with its probability."""
    exact_amount = F.col("refundable") * F.col("percent").cast("decimal(3,0)") / 100
    rounded_amounts = F.array_distinct(
        F.array(
            F.floor(exact_amount, 2).cast(AMOUNT), F.ceil(exact_amount, 2).cast(AMOUNT)
        )
    )
    return (
        pools.select(*_PRICE_KEYS)
        .distinct()
        .join(F.broadcast(estimate_refund_percent_odds(matched_refunds)), "evidence")
        .withColumn("refund_amount", F.explode(rounded_amounts))
        .groupBy(*_PRICE_KEYS, "refund_amount")
        .agg(F.sum("amount_odds").alias("amount_odds"))
    )
