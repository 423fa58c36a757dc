"""Restaurant loyalty programme: spend, visits, favourites, points and ledgers.

``purchases`` has one row per unit bought and no key: identical rows are real
units and every one counts.  ``menu`` and ``members`` are keyed by their
first column.  One customer may hold a large share of all purchases, so no
operator here moves a customer's raw rows through a join or a ranking:
purchases are first compacted by partial aggregation to unit counts per
(customer, date, product), whose number per customer is bounded by the
calendar and the menu.  Only those counts meet ``members``, are ranked and,
where the answer lists every purchase, are expanded back into rows at the
very end.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.numeric import share_pct
from kitchenledger.functions.timecalc import weeks_between
from kitchenledger.operators.ranking import expand, nearest_events, top_k


def menu_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases joined to the menu; NULL and unknown product ids drop out."""
    return purchases.join(menu, "product_id", "inner")


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of each customer's purchases (NULL customer is one group)."""
    return menu_purchases(purchases, menu).groupBy("customer_id").agg(F.sum("price").alias("total_spend"))


def visit_days(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer."""
    return (
        menu_purchases(purchases, menu)
        .groupBy("customer_id")
        .agg(F.count_distinct("order_date").alias("visit_days"))
    )


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Exactly one first item per customer.

    Earliest date first (NULL dates last), then the smallest name in
    code-point order.  A single min-aggregate over a sort key, so the
    work is split by partial aggregation however many rows one customer has.
    """
    key = F.struct(
        F.col("order_date").isNull().alias("no_date"),
        F.col("order_date"),
        F.col("product_name").isNull().alias("no_name"),
        F.col("product_name"),
    )
    return (
        menu_purchases(purchases, menu)
        .groupBy("customer_id")
        .agg(F.min(key).alias("_first"))
        .select("customer_id", F.col("_first.product_name").alias("product_name"))
    )


def best_seller(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most bought item names, ties broken by the smaller name."""
    counts = (
        menu_purchases(purchases, menu)
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return top_k(counts, k, F.desc("purchases"), F.asc_nulls_last("product_name"))


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought item names, every tie kept."""
    counts = (
        menu_purchases(purchases, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    top = F.max("purchases").over(Window.partitionBy("customer_id"))
    return counts.withColumn("_top", top).where(F.col("purchases") == F.col("_top")).drop("_top")


UNITS = "units"


def purchase_units(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases compacted to one row per (customer, date, product) with its ``units``,
    then joined to the menu (unknown and NULL products drop out).

    Purchases are dealt out by all three columns before they are counted, and the
    menu lookup runs on the compacted rows.  Few purchases repeat, so counting them
    where they are read would hold nearly every row of a file part in memory.
    """
    key = ["customer_id", "order_date", "product_id"]
    units = purchases.select(*key).repartition(*key).groupBy(*key).agg(F.count(F.lit(1)).alias(UNITS))
    return units.join(menu, "product_id", "inner")


def _member_units(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return purchase_units(purchases, menu).join(members, "customer_id", "inner")


AROUND_JOINING = ["customer_id", "product_name", "order_date", "join_date"]


def first_after_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase on a member's earliest date on or after joining (a forward as-of match).

    Repeated rows stay repeated; see :func:`kitchenledger.operators.ranking.nearest_events`.
    """
    return nearest_events(
        purchase_units(purchases, menu),
        members,
        "customer_id",
        "order_date",
        "join_date",
        AROUND_JOINING,
        forward=True,
        count_col=UNITS,
    )


def last_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase on a member's latest date strictly before joining (a backward as-of match)."""
    return nearest_events(
        purchase_units(purchases, menu),
        members,
        "customer_id",
        "order_date",
        "join_date",
        AROUND_JOINING,
        forward=False,
        count_col=UNITS,
    )


def pre_membership_basket(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, separator: str = " , "
) -> DataFrame:
    """Everything a member bought before joining: sorted item list, count and amount.

    Names are listed in code-point order with repeats kept.  The list is built
    from per-name counts (at most one entry per menu name), so a member with a
    million purchases ships a few hundred (name, count) pairs through the
    shuffle, not a million names.
    """
    kept = _member_units(purchases, menu, members).where(F.col("order_date") < F.col("join_date"))
    per_name = kept.groupBy("customer_id", "product_name").agg(
        F.sum(UNITS).alias("_rows"), F.sum(F.col("price") * F.col(UNITS)).alias("_amount")
    )
    names = F.array_sort(
        F.collect_list(F.when(F.col("product_name").isNotNull(), F.struct("product_name", "_rows")))
    )
    repeated = F.flatten(F.transform(names, lambda e: F.array_repeat(e["product_name"], e["_rows"].cast("int"))))
    return per_name.groupBy("customer_id").agg(
        F.array_join(repeated, separator).alias("items"),
        F.sum("_rows").alias("item_count"),
        F.sum("_amount").alias("amount"),
    )


def _points_factor(rate: int, multipliers: dict[int, int]):
    factor = None
    for product_id, multiplier in sorted(multipliers.items()):
        cond = F.col("product_id") == F.lit(product_id)
        factor = F.when(cond, F.lit(rate * multiplier)) if factor is None else factor.when(cond, F.lit(rate * multiplier))
    return F.lit(rate) if factor is None else factor.otherwise(F.lit(rate))


def loyalty_points(
    purchases: DataFrame, menu: DataFrame, rate: int = 10, multipliers: dict[int, int] | None = None
) -> DataFrame:
    """Points per customer: ``rate`` per currency unit, times a per-product multiplier."""
    multipliers = {1: 2} if multipliers is None else multipliers
    points = F.col("price") * _points_factor(rate, multipliers)
    return menu_purchases(purchases, menu).groupBy("customer_id").agg(F.sum(points).alias("points"))


def promotion_points(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, last_day: int = 7, rate: int = 10, multiplier: int = 2
) -> DataFrame:
    """Joining-promotion points: double points from day 0 to ``last_day`` after joining, 0 otherwise.

    Members with any joined purchase appear, even with 0 points.
    """
    days = F.datediff("order_date", "join_date")
    points = F.when(days.between(0, last_day), F.col("price") * (rate * multiplier) * F.col(UNITS)).otherwise(F.lit(0))
    return _member_units(purchases, menu, members).groupBy("customer_id").agg(F.sum(points).alias("points"))


def promotion_points_as_asked(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    through: datetime.date = datetime.date(2021, 1, 31),
    first_week_days: int = 7,
    rate: int = 10,
    multipliers: dict[int, int] | None = None,
) -> DataFrame:
    """Members' points up to ``through``: every item doubles in the first week
    after joining (days 0 to 6); all other purchases earn ordinary points."""
    multipliers = {1: 2} if multipliers is None else multipliers
    days = F.datediff("order_date", "join_date")
    points = F.when(days.between(0, first_week_days - 1), F.col("price") * (rate * 2)).otherwise(
        F.col("price") * _points_factor(rate, multipliers)
    ) * F.col(UNITS)
    return (
        _member_units(purchases, menu, members)
        .where(F.col("order_date") <= F.lit(through))
        .groupBy("customer_id")
        .agg(F.sum(points).alias("points"))
    )


def member_flag():
    """'Y' when the purchase is on or after a known join date, else 'N'."""
    joined = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return F.when(joined, F.lit("Y")).otherwise(F.lit("N"))


def purchase_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every joined purchase with item, price and a Y/N membership flag for its date."""
    return expand(_spread(_ledger_units(purchases, menu, members)), LEDGER_COLUMNS, UNITS)


def _spread(units: DataFrame) -> DataFrame:
    """Deal compacted rows by customer, date and item, so that one customer's rows are expanded by many tasks."""
    return units.repartition("customer_id", "order_date", "product_name")


LEDGER_COLUMNS = ["customer_id", "order_date", "product_name", "price", "member"]


def _ledger_units(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The ledger compacted to unit counts per distinct row."""
    return (
        purchase_units(purchases, menu)
        .join(members, "customer_id", "left")
        .select("customer_id", "order_date", "product_name", "price", member_flag().alias("member"), UNITS)
    )


def ranked_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The purchase ledger plus the dense rank of each member purchase's date.

    Ranks are computed over the distinct (customer, date) pairs of member
    purchases -- at most one per calendar day per customer -- and joined back
    on (customer, date), so a customer with a huge share of rows is spread over
    many join keys instead of one window partition.  Non-member rows get NULL.
    """
    ledger = _ledger_units(purchases, menu, members)
    member_days = ledger.where(F.col("member") == "Y").select("customer_id", "order_date").distinct()
    ranks = member_days.select(
        "customer_id",
        "order_date",
        F.lit("Y").alias("member"),
        F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date")).alias("ranking"),
    )
    ranked = ledger.join(ranks, ["customer_id", "order_date", "member"], "left")
    return expand(ranked, [*LEDGER_COLUMNS, "ranking"], UNITS)


def promotion_week_offsets(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Calendar weeks (Saturday/Sunday boundaries) from joining to each member purchase."""
    offsets = (
        _member_units(purchases, menu, members)
        .where(F.col("order_date").isNotNull() & F.col("join_date").isNotNull())
        .select(
            "customer_id",
            "product_name",
            "order_date",
            "join_date",
            weeks_between("join_date", "order_date").alias("week_offset"),
            UNITS,
        )
    )
    return expand(_spread(offsets), ["customer_id", "product_name", "order_date", "join_date", "week_offset"], UNITS)


def customer_summary(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, rate: int = 10, multipliers: dict[int, int] | None = None
) -> DataFrame:
    """One loyalty statement per customer: spend, visit days, points and membership.

    Covers every non-NULL customer with a joined purchase or a members row;
    customers without purchases show 0 for the three figures.
    """
    multipliers = {1: 2} if multipliers is None else multipliers
    points = F.col("price") * _points_factor(rate, multipliers)
    # Two levels instead of a distinct count beside sums: per (customer, day)
    # first, then per customer, where each non-NULL day is one visit.
    daily = (
        menu_purchases(purchases, menu)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("_spend"), F.sum(points).alias("_points"))
    )
    activity = daily.groupBy("customer_id").agg(
        F.sum("_spend").alias("total_spend"),
        F.count("order_date").alias("visit_days"),
        F.sum("_points").alias("points"),
        F.lit(True).alias("_bought"),
    )
    joined = activity.join(members.where(F.col("customer_id").isNotNull()), "customer_id", "full")
    bought = F.col("_bought").isNotNull()
    return joined.select(
        "customer_id",
        F.when(bought, F.col("total_spend")).otherwise(F.lit(0)).cast("bigint").alias("total_spend"),
        F.when(bought, F.col("visit_days")).otherwise(F.lit(0)).cast("bigint").alias("visit_days"),
        F.when(bought, F.col("points")).otherwise(F.lit(0)).cast("bigint").alias("points"),
        "join_date",
        F.when(F.col("join_date").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("member"),
    )


def monthly_points_statement(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    first_week_days: int = 7,
    rate: int = 10,
    multipliers: dict[int, int] | None = None,
) -> DataFrame:
    """Points earned per customer and calendar month, first-week double points for members."""
    multipliers = {1: 2} if multipliers is None else multipliers
    days = F.datediff("order_date", "join_date")
    first_week = F.col("join_date").isNotNull() & days.between(0, first_week_days - 1)
    points = F.when(first_week, F.col("price") * (rate * 2)).otherwise(F.col("price") * _points_factor(rate, multipliers))
    rows = (
        purchase_units(purchases, menu)
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .join(members, "customer_id", "left")
        .withColumn("month_start", F.trunc("order_date", "month"))
    )
    monthly = rows.groupBy("customer_id", "month_start", "join_date").agg(
        F.sum(UNITS).alias("purchases"), F.sum(points * F.col(UNITS)).alias("points")
    )
    is_member = F.col("join_date").isNotNull() & (F.col("join_date") <= F.last_day("month_start"))
    return monthly.select(
        "customer_id",
        "month_start",
        "purchases",
        "points",
        F.when(is_member, F.lit("Y")).otherwise(F.lit("N")).alias("member"),
    )


def member_retention(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Share of each joining-month cohort that buys in each later month.

    cohort_month is the first day of the join month; months_since_joining
    counts calendar months from it (0 is the join month).  active_members
    is the number of the cohort's members with a joined purchase in that
    month, cohort_members the cohort's size, and retention_pct their ratio
    as decimal(5,1), rounded half away from zero.  Months before joining
    are left out.  Distinct (member, month) pairs are formed first, so a
    member with many purchases adds one row per month.
    """
    cohort = F.trunc("join_date", "month")
    known = members.where(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull()).select(
        "customer_id", cohort.alias("cohort_month")
    )
    sizes = known.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_members"))
    months = (
        menu_purchases(purchases, menu)
        .where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("_month"))
        .distinct()
        .join(known, "customer_id", "inner")
        .select(
            "customer_id",
            "cohort_month",
            F.months_between("_month", "cohort_month").cast("int").alias("months_since_joining"),
        )
        .where(F.col("months_since_joining") >= 0)
    )
    active = months.groupBy("cohort_month", "months_since_joining").agg(F.count(F.lit(1)).alias("active_members"))
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since_joining",
        "active_members",
        "cohort_members",
        share_pct("active_members", "cohort_members").alias("retention_pct"),
    )


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

_JOINED = "purchases p JOIN menu m ON p.product_id = m.product_id"
_MEMBER_JOINED = f"{_JOINED} JOIN members j ON p.customer_id = j.customer_id"

CUSTOMER_SPEND_SQL = f"SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spend FROM {_JOINED} GROUP BY p.customer_id"

VISIT_DAYS_SQL = f"SELECT p.customer_id, count(DISTINCT p.order_date) AS visit_days FROM {_JOINED} GROUP BY p.customer_id"

FIRST_PURCHASE_SQL = f"""SELECT customer_id, product_name FROM (
  SELECT p.customer_id, m.product_name,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY p.order_date NULLS LAST, m.product_name NULLS LAST) AS pick
  FROM {_JOINED}) t WHERE pick = 1"""

BEST_SELLER_SQL = f"""SELECT m.product_name, count(*) AS purchases FROM {_JOINED}
GROUP BY m.product_name ORDER BY purchases DESC, m.product_name LIMIT 1"""

FAVOURITE_ITEMS_SQL = f"""SELECT customer_id, product_name, purchases FROM (
  SELECT p.customer_id, m.product_name, count(*) AS purchases,
         max(count(*)) OVER (PARTITION BY p.customer_id) AS top
  FROM {_JOINED} GROUP BY p.customer_id, m.product_name) t WHERE purchases = top"""

FIRST_AFTER_JOINING_SQL = f"""SELECT customer_id, product_name, order_date, join_date FROM (
  SELECT p.customer_id, m.product_name, p.order_date, j.join_date,
         min(p.order_date) OVER (PARTITION BY p.customer_id) AS edge
  FROM {_MEMBER_JOINED} WHERE p.order_date >= j.join_date) t WHERE order_date = edge"""

LAST_BEFORE_JOINING_SQL = f"""SELECT customer_id, product_name, order_date, join_date FROM (
  SELECT p.customer_id, m.product_name, p.order_date, j.join_date,
         max(p.order_date) OVER (PARTITION BY p.customer_id) AS edge
  FROM {_MEMBER_JOINED} WHERE p.order_date < j.join_date) t WHERE order_date = edge"""

PRE_MEMBERSHIP_BASKET_SQL = f"""SELECT p.customer_id, string_agg(m.product_name, ' , ' ORDER BY m.product_name) AS items,
  count(*) AS item_count, CAST(sum(m.price) AS BIGINT) AS amount
FROM {_MEMBER_JOINED} WHERE p.order_date < j.join_date GROUP BY p.customer_id"""

LOYALTY_POINTS_SQL = f"""SELECT p.customer_id,
  CAST(sum(CASE WHEN p.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
FROM {_JOINED} GROUP BY p.customer_id"""

PROMOTION_POINTS_SQL = f"""SELECT p.customer_id,
  CAST(sum(CASE WHEN p.order_date - j.join_date BETWEEN 0 AND 7 THEN m.price * 20 ELSE 0 END) AS BIGINT) AS points
FROM {_MEMBER_JOINED} GROUP BY p.customer_id"""

PROMOTION_POINTS_AS_ASKED_SQL = f"""SELECT p.customer_id,
  CAST(sum(CASE WHEN p.order_date - j.join_date BETWEEN 0 AND 6 THEN m.price * 20
                WHEN p.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
FROM {_MEMBER_JOINED} WHERE p.order_date <= DATE '2021-01-31' GROUP BY p.customer_id"""

PURCHASE_LEDGER_SQL = f"""SELECT p.customer_id, p.order_date, m.product_name, m.price,
  CASE WHEN j.join_date IS NOT NULL AND p.order_date >= j.join_date THEN 'Y' ELSE 'N' END AS member
FROM {_JOINED} LEFT JOIN members j ON p.customer_id = j.customer_id"""

RANKED_LEDGER_SQL = f"""SELECT *, CASE WHEN member = 'Y' THEN CAST(dense_rank() OVER (PARTITION BY customer_id, member ORDER BY order_date) AS INTEGER) END AS ranking
FROM ({PURCHASE_LEDGER_SQL}) ledger"""

PROMOTION_WEEK_OFFSETS_SQL = f"""SELECT p.customer_id, m.product_name, p.order_date, j.join_date,
  CAST(floor((p.order_date - DATE '1899-12-31') / 7) - floor((j.join_date - DATE '1899-12-31') / 7) AS INTEGER) AS week_offset
FROM {_MEMBER_JOINED} WHERE p.order_date IS NOT NULL AND j.join_date IS NOT NULL"""

CUSTOMER_SUMMARY_SQL = f"""WITH activity AS (
  SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spend, count(DISTINCT p.order_date) AS visit_days,
         CAST(sum(CASE WHEN p.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
  FROM {_JOINED} WHERE p.customer_id IS NOT NULL GROUP BY p.customer_id)
SELECT coalesce(a.customer_id, j.customer_id) AS customer_id,
  CASE WHEN a.customer_id IS NULL THEN 0 ELSE a.total_spend END AS total_spend,
  CASE WHEN a.customer_id IS NULL THEN 0 ELSE a.visit_days END AS visit_days,
  CASE WHEN a.customer_id IS NULL THEN 0 ELSE a.points END AS points,
  j.join_date, CASE WHEN j.join_date IS NOT NULL THEN 'Y' ELSE 'N' END AS member
FROM activity a FULL JOIN (SELECT * FROM members WHERE customer_id IS NOT NULL) j ON a.customer_id = j.customer_id"""

MONTHLY_POINTS_STATEMENT_SQL = f"""SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month_start, count(*) AS purchases,
  CAST(sum(CASE WHEN j.join_date IS NOT NULL AND p.order_date - j.join_date BETWEEN 0 AND 6 THEN m.price * 20
                WHEN p.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points,
  CASE WHEN max(j.join_date) IS NOT NULL
        AND max(j.join_date) <= last_day(CAST(date_trunc('month', p.order_date) AS DATE)) THEN 'Y' ELSE 'N' END AS member
FROM {_JOINED} LEFT JOIN members j ON p.customer_id = j.customer_id
WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL
GROUP BY p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE)"""

MEMBER_RETENTION_SQL = f"""WITH known AS (
  SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month FROM members
  WHERE customer_id IS NOT NULL AND join_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_members FROM known GROUP BY 1),
months AS (
  SELECT DISTINCT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS m
  FROM {_JOINED} WHERE p.order_date IS NOT NULL),
active AS (
  SELECT k.cohort_month, CAST(date_diff('month', k.cohort_month, months.m) AS INTEGER) AS months_since_joining,
         count(*) AS active_members
  FROM months JOIN known k ON months.customer_id = k.customer_id
  WHERE months.m >= k.cohort_month GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since_joining, a.active_members, s.cohort_members,
  CAST(((2000 * a.active_members + s.cohort_members) // (2 * s.cohort_members)) / 10.0 AS DECIMAL(5,1)) AS retention_pct
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month"""
