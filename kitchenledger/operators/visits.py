"""What restaurant customers do visit by visit: baskets, returns, the effect of joining, and menu sales.

A visit is one customer on one ``order_date``.  Purchases are first reduced to visits
by partial aggregation, so a customer holds at most one row per calendar day however
much they buy, and no later step sees anybody's single purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.operators.loyalty import menu_purchases


def items_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of different menu names bought on one visit, with their number of visits and lift.

    ``lift`` is how many times more often than by chance the two meet; ``item_a`` is the
    name that comes first in code-point order.

    Equal baskets are counted once before pairs are made inside each of them, and what is
    left to rank has at most one row per pair of menu names.
    """
    # Item 0 stands for the visit itself and lies in every basket.
    listed = menu.select(F.array_insert(F.array_sort(F.collect_set("product_name")), 1, F.lit(None)).alias("names"))
    names = listed.select(F.posexplode("names").alias("item", "name")).where("item > 0")
    items = menu.join(names, F.col("product_name") == F.col("name"))
    bought = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    visits = (
        bought.join(items.select("product_id", "item"), "product_id", "inner")
        .groupBy("customer_id", "order_date")
        .agg(F.array_sort(F.collect_set("item")).alias("basket"))
    )
    baskets = visits.groupBy(F.array_insert("basket", 1, F.lit(0)).alias("basket")).agg(F.count(F.lit(1)).alias("visits"))
    first = baskets.select("visits", "basket", F.explode("basket").alias("a"))
    pairs = first.select("visits", "a", F.explode(F.filter("basket", lambda b: b >= F.col("a"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.sum("visits").alias("visits_together"))

    def alone(side: str):
        """Visits with the item on ``side``, from the pair that it forms with itself."""
        return F.max(F.when(F.col("a") == F.col("b"), F.col("visits_together"))).over(Window.partitionBy(side)).cast("double")

    every = counts.select(F.max("visits_together").cast("double")).scalar()
    lift = F.col("visits_together") * F.col("_every") / (F.col("_a") * F.col("_b"))
    scored = counts.select("*", alone("a").alias("_a"), alone("b").alias("_b"), every.alias("_every"))
    return (
        scored.where((F.col("a") > 0) & (F.col("a") < F.col("b")))
        .join(names.select(F.col("item").alias("a"), F.col("name").alias("item_a")), "a")
        .join(names.select(F.col("item").alias("b"), F.col("name").alias("item_b")), "b")
        .select("item_a", "item_b", "visits_together", lift.alias("lift"))
    )


def membership_effect(purchases: DataFrame, menu: DataFrame, members: DataFrame, days: int = 90) -> DataFrame:
    """Visits and spend of each member in the ``days`` days before joining and the ``days`` days from joining.

    ``comparable`` is 'Y' when the purchases cover both windows in full, so that neither
    is short of data.  Members without purchases show zeros; those without a join date are left out.
    """
    bought = menu_purchases(purchases, menu).where(F.col("order_date").isNotNull())
    visits = bought.groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend"))
    joined = members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    near = joined.join(visits, "customer_id", "left").withColumn("_day", F.datediff("order_date", "join_date"))
    before, after = F.col("_day").between(-days, -1), F.col("_day").between(0, days - 1)
    counted = near.groupBy("customer_id", "join_date").agg(
        F.count_if(before).alias("visits_before"),
        F.count_if(after).alias("visits_after"),
        F.coalesce(F.sum(F.when(before, F.col("spend"))), F.lit(0)).alias("spend_before"),
        F.coalesce(F.sum(F.when(after, F.col("spend"))), F.lit(0)).alias("spend_after"),
    )
    first, last = (bought.select(edge("order_date").alias("edge")).scalar() for edge in (F.min, F.max))
    covered = (F.date_sub("join_date", days) >= first) & (F.date_add("join_date", days - 1) <= last)
    return counted.withColumn("comparable", F.when(covered, F.lit("Y")).otherwise(F.lit("N")))


def next_visit_curve(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Share of visits followed by another within n days, by the Kaplan-Meier estimate.

    A customer's last visit counts as still away from that day to the last day of the data,
    so recent visits don't make customers look lost.  One row per number of days after
    which somebody came back.

    After the gaps between visits are counted, every step works on one row per number of
    days or date, which the calendar bounds.
    """
    bought = menu_purchases(purchases, menu).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    visits = bought.select("customer_id", "order_date").distinct()
    next_date = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = visits.select("order_date", F.datediff(next_date, "order_date").alias("gap"))
    # Visits without a next one are told apart by their date: the latest of these is the last day of all.
    ended = gaps.groupBy("gap", F.when(F.col("gap").isNull(), F.col("order_date")).alias("away_from")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    away = F.datediff(ended.select(F.max("away_from")).scalar(), "away_from")
    followed = ended.select(F.coalesce("gap", away).alias("days"), "visits", F.col("gap").isNotNull().alias("back"))
    per_day = followed.groupBy("days").agg(
        F.sum("visits").alias("_all"), F.coalesce(F.sum(F.when(F.col("back"), F.col("visits"))), F.lit(0)).alias("returned")
    )
    listed = per_day.select(
        F.sum("_all").alias("visits"), F.array_sort(F.collect_list(F.struct(F.col("days").cast("bigint").alias("days"), "_all", "returned"))).alias("listed")
    )
    nothing = F.array().cast("array<struct<days:bigint,at_risk:bigint,returned:bigint,share_back:double>>")

    def follow(so_far, day):
        """The curve with one more number of days, and what is left for the next."""
        still_away = so_far["still_away"] * (1 - day["returned"] / so_far["at_risk"])
        row = F.struct(day["days"].alias("days"), so_far["at_risk"], day["returned"].alias("returned"), (1 - still_away).alias("share_back"))
        return F.struct((so_far["at_risk"] - day["_all"]).alias("at_risk"), still_away.alias("still_away"), F.array_append(so_far["curve"], row).alias("curve"))

    start = F.struct(F.col("visits").alias("at_risk"), F.lit(1.0).alias("still_away"), nothing.alias("curve"))
    return listed.select(F.inline(F.aggregate("listed", start, follow)["curve"])).where("returned > 0")


def monthly_menu_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue of every menu item in each month with sales, its share and its change on the month before.

    Items that nobody bought in such a month have a row with 0 units.  ``revenue`` is NULL
    for an item without a price.
    """
    month = F.to_date(F.date_trunc("month", "order_date"))
    sold = (
        purchases.where(F.col("order_date").isNotNull())
        .join(menu.select("product_id"), "product_id", "left_semi")
        .groupBy(month.alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    # One row per month, with the units of all its items in a map.
    months = sold.groupBy("month").agg(F.map_from_entries(F.collect_list(F.struct("product_id", "units"))).alias("sold"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("sold").alias("sold_before"))
    months = months.join(before, "month", "left")
    listed = menu.select(F.collect_list(F.struct("product_id", "product_name", "price"))).scalar()
    rows = months.select("month", "sold", "sold_before", F.explode(listed).alias("item"))

    def units(of: str):
        return F.coalesce(F.try_element_at(F.col(of), F.col("item.product_id")), F.lit(0))

    sales = rows.select("month", "item.*", units("sold").alias("units"), units("sold_before").alias("_before"))
    sales = sales.withColumn("revenue", F.col("units") * F.col("price"))
    takings = F.sum("revenue").over(Window.partitionBy("month"))
    return sales.select(
        "month",
        "product_id",
        "product_name",
        "units",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), takings).alias("revenue_share"),
        (F.col("units") - F.col("_before")).alias("units_change"),
    )


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

ITEMS_BOUGHT_TOGETHER_SQL = """WITH bought AS (
  SELECT DISTINCT p.customer_id, p.order_date, m.product_name AS item FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL),
alone AS (SELECT item, count(*) AS n FROM bought GROUP BY item),
every AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM bought) v),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS n FROM bought a JOIN bought b
          ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, p.n AS visits_together, CAST(p.n AS DOUBLE) * every.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN alone a ON a.item = item_a JOIN alone b ON b.item = item_b, every"""

MEMBERSHIP_EFFECT_SQL = """WITH bought AS (
  SELECT p.customer_id, p.order_date, m.price FROM purchases p JOIN menu m ON p.product_id = m.product_id),
span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM bought)
SELECT s.customer_id, s.join_date,
  count(DISTINCT b.order_date) FILTER (WHERE b.order_date < s.join_date) AS visits_before,
  count(DISTINCT b.order_date) FILTER (WHERE b.order_date >= s.join_date) AS visits_after,
  CAST(coalesce(sum(b.price) FILTER (WHERE b.order_date < s.join_date), 0) AS BIGINT) AS spend_before,
  CAST(coalesce(sum(b.price) FILTER (WHERE b.order_date >= s.join_date), 0) AS BIGINT) AS spend_after,
  CASE WHEN s.join_date - 90 >= (SELECT lo FROM span) AND s.join_date + 89 <= (SELECT hi FROM span) THEN 'Y' ELSE 'N' END AS comparable
FROM members s LEFT JOIN bought b
  ON b.customer_id = s.customer_id AND b.order_date BETWEEN s.join_date - 90 AND s.join_date + 89
WHERE s.join_date IS NOT NULL GROUP BY s.customer_id, s.join_date"""

NEXT_VISIT_CURVE_SQL = """WITH visits AS (
  SELECT DISTINCT p.customer_id, p.order_date FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL),
followed AS (
  SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date FROM visits),
spans AS (SELECT coalesce(next_date, (SELECT max(order_date) FROM visits)) - order_date AS days, next_date IS NOT NULL AS back FROM followed),
per_day AS (SELECT s.days, count(*) AS returned, (SELECT count(*) FROM spans o WHERE o.days >= s.days) AS at_risk
            FROM spans s WHERE s.back GROUP BY s.days)
SELECT CAST(d.days AS BIGINT) AS days, d.at_risk, d.returned,
  1 - (SELECT product(1 - CAST(e.returned AS DOUBLE) / e.at_risk) FROM per_day e WHERE e.days <= d.days) AS share_back
FROM per_day d"""

MONTHLY_MENU_SALES_SQL = """WITH bought AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, m.product_id FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL),
counted AS (SELECT month, product_id, count(*) AS units FROM bought GROUP BY 1, 2),
grid AS (
  SELECT g.month, m.product_id, m.product_name, coalesce(c.units, 0) AS units, coalesce(c.units, 0) * m.price AS revenue,
    coalesce(c.units, 0) - coalesce(b.units, 0) AS units_change
  FROM (SELECT DISTINCT month FROM bought) g CROSS JOIN menu m
  LEFT JOIN counted c ON c.month = g.month AND c.product_id = m.product_id
  LEFT JOIN counted b ON b.month = CAST(g.month - INTERVAL 1 MONTH AS DATE) AND b.product_id = m.product_id)
SELECT month, product_id, product_name, units, CAST(revenue AS BIGINT) AS revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0 THEN CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY month) END AS revenue_share,
  units_change
FROM grid"""
