"""Streaming jobs: ingest, running aggregates and upserts over the input tables.

Each ``stream_*`` function takes the folder of input tables, runs its
streaming query to the end of the available input and returns the stored
result.  The ``*_stream`` functions underneath take the source path, the
store and the trigger size explicitly, so the same code serves a landing
folder that receives new files over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kitchenledger.functions.numeric import share_pct
from kitchenledger.operators import cleaning, loyalty, pricing
from kitchenledger.operators.fleet import has_pickup
from kitchenledger.operators.sessions import order_sessions
from kitchenledger.plans import inputs
from kitchenledger.sources import schemas
from kitchenledger.sources.store import TableStore, job_store
from kitchenledger.streaming.changelog import BATCH_COLUMN, BatchLog


def stream_source(data_dir: str, name: str) -> str:
    """Stream path of table ``name``: a one-name pattern, so the table may be
    a single Parquet file or a folder that new files land in."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# -- ingest ------------------------------------------------------------------


def ingest_order_lines_stream(spark: SparkSession, source: str, store: TableStore, max_files_per_trigger=None) -> DataFrame:
    """Append cleaned order lines to a Parquet table through Spark's exactly-once file sink."""
    lines = cleaning.clean_order_lines(read_stream(spark, source, schemas.CUSTOMER_ORDERS, max_files_per_trigger))
    sink = store.path("order_lines")
    run_available(lines.writeStream.format("parquet").option("path", sink), store.path("_checkpoints/order_lines"))
    return spark.read.schema(schemas.CUSTOMER_ORDERS).parquet(sink)


def stream_order_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_order_lines_ingest", data_dir)
    return ingest_order_lines_stream(spark, stream_source(data_dir, "customer_orders"), store)


# -- running aggregates in update mode ----------------------------------------

HOURLY = _schema(("window_start", TimestampNTZType()), ("window_end", TimestampNTZType()), ("item_count", LongType()))


def hourly_volume_stream(spark: SparkSession, source: str, store: TableStore, max_files_per_trigger=None) -> DataFrame:
    """Lines per one-hour tumbling window of order_time.

    No watermark: a line arriving days late still updates its own window.
    The state holds one count per hour of history, so it stays small.
    """
    lines = cleaning.clean_order_lines(read_stream(spark, source, schemas.CUSTOMER_ORDERS, max_files_per_trigger))
    counts = (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(F.window("order_time", "1 hour").alias("w"))
        .agg(F.count("order_id").alias("item_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_count")
    )
    table = BatchLog(store, "hourly_volume", HOURLY)
    run_available(counts.writeStream.outputMode("update").foreachBatch(table.append), store.path("_checkpoints/hourly"))
    return table.newest("window_start")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_hourly_volume", data_dir)
    return hourly_volume_stream(spark, stream_source(data_dir, "customer_orders"), store)


RUNNER_COUNTS = _schema(("runner_id", LongType()), ("assigned", LongType()), ("delivered", LongType()))


def runner_success_stream(spark: SparkSession, source: str, store: TableStore, max_files_per_trigger=None) -> DataFrame:
    """Running assigned and delivered counts per courier, with the success share."""
    runs = cleaning.type_deliveries(read_stream(spark, source, schemas.RUNNER_ORDERS, max_files_per_trigger))
    counts = (
        runs.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("assigned"), F.count_if(cleaning.is_delivered()).alias("delivered"))
    )
    table = BatchLog(store, "runner_counts", RUNNER_COUNTS)
    run_available(counts.writeStream.outputMode("update").foreachBatch(table.append), store.path("_checkpoints/runners"))
    return table.newest("runner_id").select("runner_id", "assigned", "delivered", share_pct("delivered", "assigned").alias("success_pct"))


def stream_runner_success(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_runner_success", data_dir)
    return runner_success_stream(spark, stream_source(data_dir, "runner_orders"), store)


POINTS = _schema(("customer_id", LongType()), ("points", LongType()))


def loyalty_points_stream(
    spark: SparkSession, source: str, menu: DataFrame, store: TableStore, max_files_per_trigger=None
) -> DataFrame:
    """Point balances per customer, updated as purchases arrive (menu is a fixed lookup)."""
    purchases = read_stream(spark, source, schemas.PURCHASES, max_files_per_trigger)
    balances = loyalty.loyalty_points(purchases, menu)
    table = BatchLog(store, "points", POINTS)
    run_available(balances.writeStream.outputMode("update").foreachBatch(table.append), store.path("_checkpoints/points"))
    return table.newest("customer_id")


def stream_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_loyalty_points", data_dir)
    menu = inputs.raw(spark, data_dir, "menu")
    return loyalty_points_stream(spark, stream_source(data_dir, "purchases"), menu, store)


DAILY_REVENUE = _schema(("order_date", DateType()), ("revenue", LongType()))


def daily_revenue_stream(
    spark: SparkSession, source: str, runs: DataFrame, store: TableStore, max_files_per_trigger=None, prices=None
) -> DataFrame:
    """Fixed-price revenue of delivered lines per order date, as lines arrive.

    Lines join the delivered runs as a static table; late lines count in
    their own date because no window is ever closed.
    """
    prices = pricing.PRICES if prices is None else prices
    lines = cleaning.clean_order_lines(read_stream(spark, source, schemas.CUSTOMER_ORDERS, max_files_per_trigger))
    delivered = cleaning.delivered_runs(runs).select("order_id")
    priced = lines.join(delivered, "order_id", "inner").withColumn("_price", pricing.price_of(prices))
    daily = (
        priced.where(F.col("_price").isNotNull())
        .groupBy(F.to_date("order_time").alias("order_date"))
        .agg(F.sum("_price").alias("revenue"))
    )
    table = BatchLog(store, "daily_revenue", DAILY_REVENUE)
    run_available(daily.writeStream.outputMode("update").foreachBatch(table.append), store.path("_checkpoints/revenue"))
    return table.newest("order_date")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_daily_revenue", data_dir)
    return daily_revenue_stream(spark, stream_source(data_dir, "customer_orders"), inputs.runs(spark, data_dir), store)


# -- upserts -------------------------------------------------------------------

RATING_LOG = _schema(("order_id", LongType()), ("rated_at", TimestampNTZType()), ("rating", IntegerType()))
REJECTED = _schema(
    ("order_id", LongType()), ("rating", IntegerType()), ("rated_at", TimestampNTZType()), ("reason", schemas.StringType())
)


def _batch_best(valid: DataFrame) -> DataFrame:
    best = F.max(F.struct("rated_at", "rating"))
    return valid.groupBy("order_id").agg(best.alias("_b")).select("order_id", "_b.rated_at", "_b.rating")


def current_ratings(log: DataFrame) -> DataFrame:
    """Resolve a rating log: per order the latest rated_at wins, then the higher rating.

    The merge is a max over (rated_at, rating), so the result does not depend
    on arrival order, batch boundaries or replays.
    """
    return _batch_best(log).select("order_id", "rating")


def _only_orders(df: DataFrame, touched: DataFrame) -> DataFrame:
    return df.join(touched, "order_id", "left_semi")


def _rating_logs(store: TableStore) -> tuple[BatchLog, BatchLog]:
    return BatchLog(store, "ratings_log", RATING_LOG), BatchLog(store, "rejected_ratings", REJECTED)


def ratings_upsert_stream(
    spark: SparkSession, source: str, runs: DataFrame, store: TableStore, max_files_per_trigger=None
) -> DataFrame:
    """Merge the ratings feed into a ratings table keyed by order, quarantining invalid rows."""
    feed = cleaning.classify_ratings(read_stream(spark, source, schemas.RATINGS, max_files_per_trigger), runs)
    ratings, rejected = _rating_logs(store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rejected.append(batch.where(F.col("reason").isNotNull()), batch_id)
        ratings.append(_batch_best(batch.where(F.col("reason").isNull())), batch_id)

    run_available(feed.writeStream.foreachBatch(merge), store.path("_checkpoints/ratings"))
    return current_ratings(ratings.rows())


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_ratings_upsert", data_dir)
    return ratings_upsert_stream(spark, stream_source(data_dir, "ratings"), inputs.runs(spark, data_dir), store)


REPORT = _schema(
    ("customer_id", LongType()),
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("rating", IntegerType()),
    ("order_time", TimestampNTZType()),
    ("pickup_time", TimestampNTZType()),
    ("wait_minutes", LongType()),
    ("duration", IntegerType()),
    ("speed_kmh", schemas.DoubleType()),
    ("item_count", LongType()),
)


def delivery_report_stream(
    spark: SparkSession, source: str, lines: DataFrame, runs: DataFrame, store: TableStore, max_files_per_trigger=None
) -> DataFrame:
    """Keep the rated-delivery report current as ratings arrive.

    Each micro-batch merges its valid ratings into the rating log, then
    recomputes the report rows of just the orders it touched from their
    resolved rating and appends them; the stored report keeps, per order,
    the rows of the newest batch that touched it.
    """
    feed = cleaning.classify_ratings(read_stream(spark, source, schemas.RATINGS, max_files_per_trigger), runs)
    ratings, rejected = _rating_logs(store)
    report = BatchLog(store, "report", REPORT)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rejected.append(batch.where(F.col("reason").isNotNull()), batch_id)
        best = _batch_best(batch.where(F.col("reason").isNull()))
        ratings.append(best, batch_id)
        touched = best.select("order_id").persist()
        resolved = current_ratings(_only_orders(ratings.rows(), touched))
        rows = pricing.delivery_report(_only_orders(lines, touched), _only_orders(runs, touched), resolved)
        report.append(rows, batch_id)
        touched.unpersist()

    run_available(feed.writeStream.foreachBatch(upsert), store.path("_checkpoints/report"))
    return report.newest("order_id")


def stream_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_delivery_report", data_dir)
    return delivery_report_stream(
        spark, stream_source(data_dir, "ratings"), inputs.lines(spark, data_dir), inputs.runs(spark, data_dir), store
    )


# -- sessions ------------------------------------------------------------------

EVENTS = _schema(("customer_id", LongType()), ("order_time", TimestampNTZType()), ("order_id", LongType()))
SESSIONS = _schema(
    ("customer_id", LongType()),
    ("session_start", TimestampNTZType()),
    ("session_end", TimestampNTZType()),
    ("orders", LongType()),
    ("item_count", LongType()),
)
SESSION_LOG = _schema(*[(f.name, f.dataType) for f in SESSIONS.fields], ("live", BooleanType()))


def _touched_ranges(new_events: DataFrame, stored: DataFrame, gap) -> DataFrame:
    """Per touched customer, the time span whose sessions a batch can change.

    A stored session is affected when it lies within the gap of the batch's
    earliest-to-latest new times; the span runs from the earliest affected
    start (or new time) to the latest affected last time (or new time).
    Sessions are maximal, so no event outside the span can join it.
    """
    bounds = new_events.groupBy("customer_id").agg(F.min("order_time").alias("_lo"), F.max("order_time").alias("_hi"))
    near = stored.join(bounds, "customer_id", "inner").where(
        (F.col("session_start") <= F.col("_hi") + gap) & (F.col("session_end") >= F.col("_lo"))
    )
    spans = near.groupBy("customer_id").agg(
        F.min("session_start").alias("_s_lo"), F.max(F.col("session_end") - gap).alias("_s_hi")
    )
    return bounds.join(spans, "customer_id", "left").select(
        "customer_id",
        F.least("_lo", "_s_lo").alias("range_lo"),
        F.greatest("_hi", "_s_hi").alias("range_hi"),
    )


def order_sessions_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    gap_minutes: int = 30,
    max_files_per_trigger=None,
) -> DataFrame:
    """Customer ordering sessions kept current as lines arrive.

    A late line can extend, split or merge sessions.  Each micro-batch
    appends its lines to an event log, works out per touched customer the
    time span its lines can affect, re-sessionizes only the events inside
    those spans (skew-safe, see :func:`order_sessions`) and writes the new
    sessions plus tombstones for stored sessions of the span that no longer
    exist.  Reads of the logs carry literal time bounds, so Parquet skips
    files far from the batch's times and the work per batch follows the
    touched span, not the whole history.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    lines = read_stream(spark, source, schemas.CUSTOMER_ORDERS, max_files_per_trigger).where(
        F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()
    )
    events = BatchLog(store, "events", EVENTS)
    sessions = BatchLog(store, "sessions", SESSION_LOG)

    def update(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("customer_id", "order_time", "order_id").persist()
        events.append(new, batch_id)
        window = new.agg(F.min("order_time"), F.max("order_time")).first()
        if window[0] is None:
            new.unpersist()
            return
        # Sessions that could touch the batch's times, located by literal bounds first.
        stored = (
            sessions.newest(
                "customer_id",
                "session_start",
                # the end only moves forward from one stored row of a session to the next
                where=(F.col("session_end") >= F.lit(window[0])) & (F.col("session_start") <= F.lit(window[1]) + gap),
            )
            .join(new.select("customer_id").distinct(), "customer_id", "left_semi")
            .where(F.col("live"))
        )
        ranges = _touched_ranges(new, stored, gap).persist()
        low, high = ranges.agg(F.min("range_lo"), F.max("range_hi")).first()
        history = (
            events.rows()
            .where(F.col("order_time").between(F.lit(low), F.lit(high)))
            .join(ranges, "customer_id", "inner")
            .where(F.col("order_time").between(F.col("range_lo"), F.col("range_hi")))
            .select("customer_id", "order_time", "order_id")
        )
        fresh = order_sessions(history, gap_minutes).withColumn("live", F.lit(True))
        replaced = (
            stored.join(ranges, "customer_id", "inner")
            .where(F.col("session_start").between(F.col("range_lo"), F.col("range_hi")))
            .select(*SESSIONS.fieldNames())
            .join(fresh.select("customer_id", "session_start"), ["customer_id", "session_start"], "left_anti")
            .withColumn("live", F.lit(False))
        )
        sessions.append(fresh.unionByName(replaced), batch_id)
        ranges.unpersist()
        new.unpersist()

    run_available(lines.writeStream.foreachBatch(update), store.path("_checkpoints/sessions"))
    return sessions.newest("customer_id", "session_start").where(F.col("live")).select(*SESSIONS.fieldNames())


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_order_sessions", data_dir)
    return order_sessions_stream(spark, stream_source(data_dir, "customer_orders"), store)


# -- two streams in one state ---------------------------------------------------

ORDER_STATUS = _schema(
    ("order_id", LongType()),
    ("item_count", LongType()),
    ("ordered_at", TimestampNTZType()),
    ("runner_id", LongType()),
    ("status", schemas.StringType()),
)


def order_status_stream(
    spark: SparkSession, lines_source: str, runs_source: str, store: TableStore, max_files_per_trigger=None
) -> DataFrame:
    """Live order board: one row per order with its size, first order time, courier and status.

    Order lines and courier records feed one running total per order, so it does not matter
    which comes first or how many days lie between them.  The state keeps one small row per
    order; no watermark drops any.
    """
    lines = read_stream(spark, lines_source, schemas.CUSTOMER_ORDERS, max_files_per_trigger)
    runs = cleaning.type_deliveries(read_stream(spark, runs_source, schemas.RUNNER_ORDERS, max_files_per_trigger))
    seen = lines.select("order_id", F.lit(1).alias("line"), "order_time").unionByName(
        runs.select("order_id", "runner_id", cleaning.is_delivered().alias("delivered")), allowMissingColumns=True
    )
    delivered = F.max("delivered")
    status = F.when(delivered, "delivered").when(~delivered, "not_delivered").otherwise("waiting")
    board = seen.groupBy("order_id").agg(
        F.count("line").alias("item_count"),
        F.min("order_time").alias("ordered_at"),
        F.max("runner_id").alias("runner_id"),
        status.alias("status"),
    )
    log = BatchLog(store, "order_status", ORDER_STATUS)
    run_available(board.writeStream.outputMode("update").foreachBatch(log.append), store.path("_checkpoints/order_status"))
    return log.newest("order_id")


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_order_status", data_dir)
    return order_status_stream(
        spark, stream_source(data_dir, "customer_orders"), stream_source(data_dir, "runner_orders"), store
    )


LATE_ORDERS = _schema(("order_id", LongType()), ("ordered_at", TimestampNTZType()))
OPEN_ORDERS = _schema(
    ("order_id", LongType()), ("ordered_at", TimestampNTZType()), ("pickups", ArrayType(TimestampNTZType()))
)
REACHED = _schema(("last_order", TimestampNTZType()), ("last_pickup", TimestampNTZType()))


def _cut_off(reached: DataFrame, delay: str) -> Column:
    """The time that both streams have reached, less ``delay``; NULL while either has brought no time."""
    last_order, last_pickup = F.max("last_order"), F.max("last_pickup")
    both = F.when(last_order.isNotNull() & last_pickup.isNotNull(), F.least(last_order, last_pickup))
    at = reached.agg((both - F.expr(f"INTERVAL {delay}")).cast("string")).first()[0]
    return F.lit(at).cast("timestamp_ntz")


def late_orders_stream(
    spark: SparkSession,
    lines_source: str,
    runs_source: str,
    store: TableStore,
    limit_minutes: int = 60,
    delay: str = "10 days",
    max_files_per_trigger=None,
) -> DataFrame:
    """Orders without a pickup within ``limit_minutes`` of their first line, each reported once.

    An order is judged when its limit lies before the cut-off: the latest time that both
    streams have reached, less ``delay``.  Each micro-batch adds its times to the orders still
    open, reports those that turn out late and stores the rest for the next one, so what is kept
    from batch to batch holds only orders of the last days.  Rows older than the cut-off of the
    batch before are not seen.  Batches are stored under their number, so a restart neither
    loses nor repeats an order.
    """
    lines = read_stream(spark, lines_source, schemas.CUSTOMER_ORDERS, max_files_per_trigger)
    runs = cleaning.type_deliveries(read_stream(spark, runs_source, schemas.RUNNER_ORDERS, max_files_per_trigger))
    events = lines.select("order_id", F.col("order_time").alias("ordered_at")).unionByName(
        runs.where(has_pickup()).select("order_id", F.col("pickup_time").alias("picked_up_at")), allowMissingColumns=True
    )
    limit = F.expr(f"INTERVAL {int(limit_minutes)} MINUTES")
    reached = BatchLog(store, "late_orders_reached", REACHED)
    open_orders = BatchLog(store, "open_orders", OPEN_ORDERS)
    late_orders = BatchLog(store, "late_orders", LATE_ORDERS)

    def judge(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        reached.append(new.agg(F.max("ordered_at").alias("last_order"), F.max("picked_up_at").alias("last_pickup")), batch_id)
        before = _cut_off(reached.rows().where(F.col(BATCH_COLUMN) < batch_id), delay)
        cut_off = _cut_off(reached.rows().where(F.col(BATCH_COLUMN) <= batch_id), delay)
        in_time = new.where(before.isNull() | (F.coalesce("ordered_at", "picked_up_at") >= before))
        kept = open_orders.batch(batch_id - 1).select("order_id", "ordered_at", F.explode_outer("pickups").alias("picked_up_at"))
        orders = (
            in_time.unionByName(kept)
            .groupBy("order_id")
            .agg(F.min("ordered_at").alias("ordered_at"), F.collect_set("picked_up_at").alias("pickups"))
            .persist()
        )
        due = F.coalesce(F.coalesce("ordered_at", F.array_max("pickups")) + limit < cut_off, F.lit(False))
        on_time = F.exists("pickups", lambda at: at.between(F.col("ordered_at") - limit, F.col("ordered_at") + limit))
        reported = late_orders.rows().where(F.col(BATCH_COLUMN) < batch_id)
        late = orders.where(due & F.col("ordered_at").isNotNull() & ~on_time)
        late_orders.append(late.join(reported, "order_id", "left_anti"), batch_id)
        open_orders.append(orders.where(~due), batch_id)
        orders.unpersist()
        new.unpersist()

    run_available(events.writeStream.foreachBatch(judge), store.path("_checkpoints/late_orders"))
    return late_orders.rows().select(*LATE_ORDERS.fieldNames())


def stream_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_store(spark, "stream_late_orders", data_dir)
    return late_orders_stream(
        spark, stream_source(data_dir, "customer_orders"), stream_source(data_dir, "runner_orders"), store
    )


# Expected-result SQL (DuckDB dialect) for the final state of each stream, over the
# raw tables; the streams must end where the batch answers are.

HOURLY_VOLUME_WINDOWS_SQL = f"""WITH {cleaning.DELIVERY_TABLES_SQL}
SELECT date_trunc('hour', order_time) AS window_start, date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
  count(order_id) AS item_count
FROM lines WHERE order_time IS NOT NULL GROUP BY 1"""

DAILY_REVENUE_SQL = f"""WITH {cleaning.DELIVERY_TABLES_SQL}
SELECT CAST(order_time AS DATE) AS order_date,
  CAST(sum(CASE WHEN pizza_id = 1 THEN 12 WHEN pizza_id = 2 THEN 10 END) AS BIGINT) AS revenue
FROM lines WHERE order_id IN (SELECT order_id FROM delivered) AND pizza_id IN (1, 2) GROUP BY 1"""

ORDER_STATUS_SQL = f"""WITH {cleaning.DELIVERY_TABLES_SQL},
o AS (SELECT order_id, count(*) AS n, min(order_time) AS t FROM lines GROUP BY order_id)
SELECT coalesce(o.order_id, r.order_id) AS order_id, coalesce(o.n, 0) AS item_count, o.t AS ordered_at, r.runner_id,
  CASE WHEN r.order_id IS NULL THEN 'waiting' WHEN r.distance IS NOT NULL AND r.distance <> 0 THEN 'delivered' ELSE 'not_delivered' END AS status
FROM o FULL JOIN runs r ON o.order_id = r.order_id"""

LATE_ORDERS_SQL = f"""WITH {cleaning.DELIVERY_TABLES_SQL},
o AS (SELECT order_id, min(order_time) AS ordered_at FROM lines GROUP BY order_id),
picked AS (SELECT order_id, pickup_time FROM runs WHERE pickup_time <> TIMESTAMP '1900-01-01'),
cut AS (SELECT CASE WHEN (SELECT max(order_time) FROM lines) < (SELECT max(pickup_time) FROM picked)
               THEN (SELECT max(order_time) FROM lines) ELSE (SELECT max(pickup_time) FROM picked) END - INTERVAL 10 DAY AS at)
SELECT o.order_id, o.ordered_at FROM o, cut WHERE o.ordered_at + INTERVAL 60 MINUTE < cut.at AND NOT EXISTS (
  SELECT 1 FROM picked p WHERE p.order_id = o.order_id AND p.pickup_time BETWEEN o.ordered_at - INTERVAL 60 MINUTE AND o.ordered_at + INTERVAL 60 MINUTE)"""
