"""Data-quality audits of the raw order and courier tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.text import is_blank, is_null_text
from kitchenledger.operators.cleaning import (
    DELIVERY_TABLES_SQL,
    delivery_text_columns,
    is_delivered,
    typed_measure_columns,
)

MEASURES = ["pickup_time", "distance", "duration"]


def _with_typed(runner_orders: DataFrame) -> DataFrame:
    """Raw courier records plus ``typed_<measure>`` columns as type_deliveries gives them."""
    text, typed = delivery_text_columns(), typed_measure_columns(prefix="clean_")
    cleaned = runner_orders.select("*", *[text[m].alias(f"clean_{m}") for m in MEASURES])
    return cleaned.select(*runner_orders.columns, *[typed[m].alias(f"typed_{m}") for m in MEASURES])


def _unreadable(column: str):
    raw = F.col(column)
    return raw.isNotNull() & ~is_null_text(raw) & ~is_blank(raw) & F.col(f"typed_{column}").isNull()


def delivery_quality_report(runner_orders: DataFrame) -> DataFrame:
    """Counts of each dirty form per courier-record column.

    Forms, first match wins: missing (NULL), null_text ('null' in any case),
    blank (empty or spaces), readable (typed to a value; any other text for
    cancellation), unreadable (e.g. '7 miles').  Per column the counts add
    up to the number of rows.  Rows are first counted per combination of the
    four forms (at most 5^4 groups, partially aggregated in every task) and
    only those counts are unpivoted.
    """

    def form(column: str):
        raw = F.col(column)
        readable = F.lit(True) if column == "cancellation" else F.col(f"typed_{column}").isNotNull()
        return (
            F.when(raw.isNull(), F.lit("missing"))
            .when(is_null_text(raw), F.lit("null_text"))
            .when(is_blank(raw), F.lit("blank"))
            .when(readable, F.lit("readable"))
            .otherwise(F.lit("unreadable"))
        )

    columns = [*MEASURES, "cancellation"]
    combos = (
        _with_typed(runner_orders)
        .select(*[form(c).alias(c) for c in columns])
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("form")) for c in columns])
    return (
        combos.select(F.explode(pairs).alias("_p"), "_rows")
        .groupBy(F.col("_p.column_name").alias("column_name"), F.col("_p.form").alias("form"))
        .agg(F.sum("_rows").alias("row_count"))
    )


def unparseable_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Courier records with a pickup, distance or duration that cannot be read.

    Values that are only NULL, 'null' or blank are not reported.  ``reason``
    lists the failing columns in the order pickup_time, distance, duration.
    """
    failing = [F.when(_unreadable(m), F.lit(m)) for m in MEASURES]
    flagged = _with_typed(runner_orders).select(*runner_orders.columns, F.concat_ws(",", *failing).alias("reason"))
    return flagged.where(F.col("reason") != "")


def orphan_order_audit(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Order ids present in only one of order lines and courier records."""
    line_counts = (
        customer_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    run_ids = runner_orders.where(F.col("order_id").isNotNull()).select("order_id", F.lit(True).alias("_run")).distinct()
    both = line_counts.join(run_ids, "order_id", "full")
    issue = F.when(F.col("_run").isNull(), F.lit("no_delivery_record")).when(
        F.col("line_count").isNull(), F.lit("no_lines")
    )
    return both.where(F.col("_run").isNull() | F.col("line_count").isNull()).select(
        "order_id", issue.alias("issue"), F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")
    )


def cancellation_reasons(runs: DataFrame) -> DataFrame:
    """How often each cleaned cancellation reason occurs, over how many couriers,
    and how many such runs were nonetheless delivered.  Long texts are kept whole."""
    reason = F.rtrim("cancellation")
    per_courier = (
        runs.where(reason != "")
        .groupBy(reason.alias("reason"), "runner_id")
        .agg(F.count(F.lit(1)).alias("_runs"), F.count_if(is_delivered()).alias("_delivered"))
    )
    return per_courier.groupBy("reason").agg(
        F.sum("_runs").alias("runs"),
        F.count("runner_id").alias("couriers"),
        F.sum("_delivered").alias("delivered_runs"),
    )


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

# Raw courier records beside their typed measures (typed_*).
_RAW_AND_TYPED = f"""WITH {DELIVERY_TABLES_SQL}
SELECT o.*, d.pickup_time AS typed_pickup_time, d.distance AS typed_distance, d.duration AS typed_duration
FROM runner_orders o JOIN runs d ON o.order_id = d.order_id"""

_FORM = """CASE WHEN {c} IS NULL THEN 'missing' WHEN lower({c}) = 'null' THEN 'null_text'
  WHEN trim({c}) = '' THEN 'blank' WHEN {readable} THEN 'readable' ELSE 'unreadable' END"""

DELIVERY_QUALITY_REPORT_SQL = f"""WITH typed AS ({_RAW_AND_TYPED}),
forms AS (
  SELECT 'pickup_time' AS column_name, {_FORM.format(c='pickup_time', readable='typed_pickup_time IS NOT NULL')} AS form FROM typed
  UNION ALL SELECT 'distance', {_FORM.format(c='distance', readable='typed_distance IS NOT NULL')} FROM typed
  UNION ALL SELECT 'duration', {_FORM.format(c='duration', readable='typed_duration IS NOT NULL')} FROM typed
  UNION ALL SELECT 'cancellation', {_FORM.format(c='cancellation', readable='true')} FROM typed)
SELECT column_name, form, count(*) AS row_count FROM forms GROUP BY 1, 2"""

_BAD = "({c} IS NOT NULL AND lower({c}) <> 'null' AND trim({c}) <> '' AND typed_{c} IS NULL)"

UNPARSEABLE_DELIVERIES_SQL = f"""WITH typed AS ({_RAW_AND_TYPED})
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation,
  concat_ws(',', CASE WHEN {_BAD.format(c='pickup_time')} THEN 'pickup_time' END,
                 CASE WHEN {_BAD.format(c='distance')} THEN 'distance' END,
                 CASE WHEN {_BAD.format(c='duration')} THEN 'duration' END) AS reason
FROM typed WHERE {_BAD.format(c='pickup_time')} OR {_BAD.format(c='distance')} OR {_BAD.format(c='duration')}"""

ORPHAN_ORDER_AUDIT_SQL = """WITH lc AS (SELECT order_id, count(*) AS n FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id),
rc AS (SELECT DISTINCT order_id FROM runner_orders WHERE order_id IS NOT NULL)
SELECT order_id, 'no_delivery_record' AS issue, n AS line_count FROM lc WHERE order_id NOT IN (SELECT order_id FROM rc)
UNION ALL
SELECT order_id, 'no_lines', 0 FROM rc WHERE order_id NOT IN (SELECT order_id FROM lc)"""

CANCELLATION_REASONS_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT rtrim(cancellation) AS reason, count(*) AS runs, count(DISTINCT runner_id) AS couriers,
  count(*) FILTER (WHERE distance IS NOT NULL AND distance <> 0) AS delivered_runs
FROM runs WHERE rtrim(cancellation) <> '' GROUP BY 1"""
