"""Per-customer and per-courier profiles combining several reports in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.numeric import share_pct
from kitchenledger.functions.text import has_value
from kitchenledger.operators.cleaning import DELIVERY_TABLES_SQL, is_delivered
from kitchenledger.operators.delivery import SHARE_SQL, WAIT_SQL, order_waits


def customer_order_history(lines: DataFrame, runs: DataFrame, rated: DataFrame) -> DataFrame:
    """One profile per delivery customer: orders, pizzas, deliveries, failures,
    customised pizzas, mean rating and first and last order time.

    Lines are reduced to one row per (customer, order) before meeting the runs
    and ratings, so each join is one row per order on each side.
    """
    changed = has_value("exclusions") | has_value("extras")
    per_order = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("pizzas"),
            F.count_if(changed).alias("changed"),
            F.min("order_time").alias("first_order"),
            F.max("order_time").alias("last_order"),
        )
    )
    status = runs.select("order_id", is_delivered().alias("delivered"))
    enriched = per_order.join(status, "order_id", "left").join(rated, "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    return enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").alias("pizzas"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(F.col("delivered").isNotNull() & ~F.col("delivered")).alias("undelivered_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("changed"))), F.lit(0)).cast("bigint").alias("changed_pizzas"),
        F.avg("rating").alias("avg_rating"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )


def runner_scorecard(runners: DataFrame, runs: DataFrame, lines: DataFrame, rated: DataFrame) -> DataFrame:
    """One scorecard per courier known to ``runners`` or ``runs``.

    Assignments, deliveries and success share, delivered kilometres, mean
    pickup wait (each order once) and mean rating.  Every part is an
    aggregate keyed by courier, so the final joins are one row per courier.
    """
    known = runs.where(F.col("runner_id").isNotNull())
    work = known.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(is_delivered()).alias("delivered"),
        F.sum(F.when(is_delivered(), F.col("distance"))).alias("_km"),
    )
    waits = (
        order_waits(lines, runs)
        .where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.avg("wait_minutes").alias("avg_wait_minutes"))
    )
    scores = (
        rated.join(known.select("order_id", "runner_id"), "order_id", "inner")
        .groupBy("runner_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rated_orders"))
    )
    roster = runners.where(F.col("runner_id").isNotNull()).select("runner_id", "registration_date")
    card = roster.join(work, "runner_id", "full").join(waits, "runner_id", "left").join(scores, "runner_id", "left")
    return card.select(
        "runner_id",
        "registration_date",
        F.coalesce("assigned", F.lit(0)).cast("bigint").alias("assigned"),
        F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
        share_pct("delivered", "assigned").alias("success_pct"),
        F.coalesce(F.col("_km").cast("double"), F.lit(0.0)).alias("total_km"),
        "avg_wait_minutes",
        "avg_rating",
        F.coalesce("rated_orders", F.lit(0)).cast("bigint").alias("rated_orders"),
    )


def order_history_features(lines: DataFrame, runs: DataFrame, known_after_hours: int = 24) -> DataFrame:
    """What was known when each order was placed, for models that must not see the future.

    Per order: its size, the customer's orders placed at least ``known_after_hours`` hours
    earlier, how many of them were not delivered and when the last of them was placed,
    and how many orders anybody had placed in the 60 minutes before.

    Earlier orders are counted up inside (customer, date) and inside each clock hour; what
    lies before comes from totals per date and per hour, which the calendar bounds.  So
    neither a customer with a large share of all orders nor the busiest day lands in one task.
    """
    orders = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("ordered_at"),
        F.count(F.lit(1)).alias("item_count"),
    )
    failed = runs.select("order_id", (~is_delivered()).cast("long").alias("failed"))
    orders = orders.join(failed, "order_id", "left")

    # Every order is seen twice: when it is placed, and when its outcome is known.
    known_at = F.col("ordered_at") + F.make_dt_interval(hours=F.lit(known_after_hours))
    placed = orders.where(F.col("customer_id").isNotNull())
    asked = placed.select("customer_id", "order_id", F.col("ordered_at").alias("at"), F.lit(1).alias("asks"))
    known = placed.select(
        "customer_id",
        known_at.alias("at"),
        F.lit(0).alias("asks"),
        F.lit(1).alias("n"),
        F.coalesce("failed", F.lit(0)).alias("bad"),
        F.col("ordered_at").alias("last"),
    )
    seen = asked.unionByName(known, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = {"n": F.sum, "bad": F.sum, "last": F.max}
    per_day = seen.groupBy("customer_id", "day").agg(*[total(c).alias(c) for c, total in totals.items()])
    carried = per_day.select("customer_id", "day", *[total(c).over(before).alias(f"{c}_before") for c, total in totals.items()])
    today = seen.select("customer_id", "day", "order_id", "asks", *[total(c).over(in_day).alias(c) for c, total in totals.items()])
    past = today.where("asks = 1").join(carried, ["customer_id", "day"], "left")

    def so_far(c: str):
        return F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))

    past = past.select(
        "order_id",
        so_far("n").alias("past_orders"),
        so_far("bad").alias("past_undelivered"),
        F.greatest("last", "last_before").alias("last_order_at"),
    )
    none = F.lit(0).cast("bigint")
    return (
        orders.join(past, "order_id", "left")
        .join(_orders_in_the_hour_before(orders), "ordered_at", "left")
        .select(
            "order_id",
            "customer_id",
            "ordered_at",
            "item_count",
            F.coalesce("past_orders", none).alias("past_orders"),
            F.coalesce("past_undelivered", none).alias("past_undelivered"),
            "last_order_at",
            "orders_last_hour",
        )
    )


def _orders_in_the_hour_before(orders: DataFrame) -> DataFrame:
    """For each moment at which orders were placed, the number placed in the 60 minutes before it."""
    leaves = F.col("ordered_at") + F.make_dt_interval(hours=F.lit(1))
    # An order counts from just after its own time until one hour later, inclusive.
    edges = [
        F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(placed).alias("placed"))
        for at, change, placed in [(F.col("ordered_at"), 1, 1), (leaves, -1, 0)]
    ]
    moments = orders.select(F.inline(F.array(*edges)))
    moments = moments.groupBy("at").agg(
        F.sum("change").alias("change"), F.max("placed").alias("placed"), F.count_if(F.col("placed") == 0).alias("leaving")
    )
    hour = Window.partitionBy(F.date_trunc("hour", "at"))
    earlier = hour.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # Orders that count when a clock hour begins are those that stop counting within it.
    count = F.sum("leaving").over(hour) + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    counted = moments.select(F.col("at").alias("ordered_at"), "placed", count.alias("orders_last_hour"))
    return counted.where("placed = 1 and ordered_at is not null").drop("placed")


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

CUSTOMER_ORDER_HISTORY_SQL = f"""WITH {DELIVERY_TABLES_SQL},
per_order AS (
  SELECT customer_id, order_id, count(*) AS pizzas,
         count(*) FILTER (WHERE (exclusions IS NOT NULL AND rtrim(exclusions) <> '')
                             OR (extras IS NOT NULL AND rtrim(extras) <> '')) AS changed,
         min(order_time) AS first_order, max(order_time) AS last_order
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id),
enriched AS (
  SELECT p.*, CASE WHEN d.order_id IS NULL THEN NULL ELSE d.distance IS NOT NULL AND d.distance <> 0 END AS delivered, r.rating
  FROM per_order p LEFT JOIN runs d ON p.order_id = d.order_id LEFT JOIN rated r ON p.order_id = r.order_id)
SELECT customer_id, count(*) AS orders, CAST(sum(pizzas) AS BIGINT) AS pizzas,
  count(*) FILTER (WHERE delivered) AS delivered_orders,
  count(*) FILTER (WHERE NOT delivered) AS undelivered_orders,
  CAST(coalesce(sum(changed) FILTER (WHERE delivered), 0) AS BIGINT) AS changed_pizzas,
  avg(rating) AS avg_rating, min(first_order) AS first_order, max(last_order) AS last_order
FROM enriched GROUP BY customer_id"""

RUNNER_SCORECARD_SQL = f"""WITH {DELIVERY_TABLES_SQL},
work AS (SELECT runner_id, count(*) AS assigned,
                count(*) FILTER (WHERE distance IS NOT NULL AND distance <> 0) AS delivered,
                sum(CAST(distance AS DECIMAL(18,6))) FILTER (WHERE distance IS NOT NULL AND distance <> 0) AS km
         FROM runs WHERE runner_id IS NOT NULL GROUP BY runner_id),
waits AS (SELECT d.runner_id, avg({WAIT_SQL.format(a='f.first_time', b='d.pickup_time')}) AS w
          FROM (SELECT order_id, min(order_time) AS first_time FROM lines GROUP BY order_id) f
          JOIN delivered d ON f.order_id = d.order_id WHERE d.runner_id IS NOT NULL GROUP BY d.runner_id),
scores AS (SELECT d.runner_id, avg(r.rating) AS avg_rating, count(*) AS rated_orders
           FROM rated r JOIN runs d ON r.order_id = d.order_id WHERE d.runner_id IS NOT NULL GROUP BY d.runner_id),
roster AS (SELECT runner_id, registration_date FROM runners WHERE runner_id IS NOT NULL)
SELECT coalesce(ro.runner_id, w.runner_id) AS runner_id, ro.registration_date,
  coalesce(w.assigned, 0) AS assigned, coalesce(w.delivered, 0) AS delivered,
  CASE WHEN w.assigned > 0 THEN {SHARE_SQL.format(p='w.delivered', w='w.assigned')} END AS success_pct,
  coalesce(CAST(w.km AS DOUBLE), 0.0) AS total_km, wt.w AS avg_wait_minutes,
  s.avg_rating, coalesce(s.rated_orders, 0) AS rated_orders
FROM roster ro FULL JOIN work w ON ro.runner_id = w.runner_id
LEFT JOIN waits wt ON wt.runner_id = coalesce(ro.runner_id, w.runner_id)
LEFT JOIN scores s ON s.runner_id = coalesce(ro.runner_id, w.runner_id)"""

ORDER_HISTORY_FEATURES_SQL = f"""WITH {DELIVERY_TABLES_SQL},
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS ordered_at, count(*) AS item_count FROM lines GROUP BY order_id),
h AS (SELECT o.*, r.order_id IS NOT NULL AND NOT coalesce(r.distance <> 0, FALSE) AS failed FROM o LEFT JOIN runs r ON o.order_id = r.order_id),
past AS (SELECT a.order_id, count(*) AS n, count(*) FILTER (WHERE b.failed) AS bad, max(b.ordered_at) AS last
         FROM h a JOIN h b ON a.customer_id = b.customer_id AND b.ordered_at <= a.ordered_at - INTERVAL 24 HOUR GROUP BY a.order_id),
busy AS (SELECT a.order_id, count(*) AS n FROM h a JOIN h b ON b.ordered_at < a.ordered_at AND b.ordered_at >= a.ordered_at - INTERVAL 60 MINUTE
         GROUP BY a.order_id)
SELECT h.order_id, h.customer_id, h.ordered_at, h.item_count, coalesce(p.n, 0) AS past_orders, coalesce(p.bad, 0) AS past_undelivered,
  p.last AS last_order_at, coalesce(b.n, 0) AS orders_last_hour
FROM h LEFT JOIN past p ON h.order_id = p.order_id LEFT JOIN busy b ON h.order_id = b.order_id"""
