"""Ingredients: standard recipes, most common changes, topping consumption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.text import WHOLE_PATTERN, has_value, id_list
from kitchenledger.operators.cleaning import DELIVERY_TABLES_SQL
from kitchenledger.operators.orders import delivered_lines
from kitchenledger.operators.ranking import top_k


def standard_ingredients(
    recipes: DataFrame, pizza_toppings: DataFrame, name_length: int = 20, separator: str = " , "
) -> DataFrame:
    """Each product's topping names, cut to ``name_length`` characters, ordered by topping id."""
    named = recipes.join(pizza_toppings, "topping_id", "inner")
    entries = F.array_sort(F.collect_list(F.struct("topping_id", F.substring("topping_name", 1, name_length).alias("n"))))
    return named.groupBy("pizza_id").agg(F.array_join(F.transform(entries, lambda e: e["n"]), separator).alias("toppings"))


def top_cell(lines: DataFrame, pizza_toppings: DataFrame, column: str, k: int = 1) -> DataFrame:
    """The ``k`` most frequent whole cells of ``column`` (lists not split), named.

    Cells without a value are skipped and trailing spaces removed; ties go to
    the smaller text.  A winner that is not a single known topping id gives no
    row -- the next text is not tried.
    """
    text = F.rtrim(F.col(column))
    counts = lines.where(has_value(column)).groupBy(text.alias(column)).agg(F.count(F.lit(1)).alias("_lines"))
    winners = top_k(counts, k, F.desc("_lines"), F.asc(column))
    trimmed = F.trim(F.col(column))
    ids = winners.withColumn("topping_id", F.when(trimmed.rlike(WHOLE_PATTERN), trimmed.try_cast("bigint")))
    return ids.join(pizza_toppings, "topping_id", "inner").select(column, "topping_name")


def top_listed_topping(lines: DataFrame, pizza_toppings: DataFrame, column: str) -> DataFrame:
    """The topping id mentioned most often inside the lists of ``column``.

    Every mention counts, repeated lines and repeated ids alike; ties go to
    the smaller id.  Lines are first compacted to counts per distinct cell,
    so the explode runs over the distinct lists only.
    """
    cells = lines.groupBy(column).agg(F.count(F.lit(1)).alias("_lines"))
    mentions = cells.select(F.explode(id_list(column)).alias("topping_id"), "_lines")
    counts = (
        mentions.join(pizza_toppings, "topping_id", "inner")
        .groupBy("topping_id", "topping_name")
        .agg(F.sum("_lines").alias("_mentions"))
    )
    top = top_k(counts, 1, F.desc("_mentions"), F.asc("topping_id"))
    return top.select(F.col("topping_id").cast("string").alias(column), "topping_name")


def top_extra(lines: DataFrame, pizza_toppings: DataFrame, k: int = 1) -> DataFrame:
    """Most common extras cell, counting whole cells."""
    return top_cell(lines, pizza_toppings, "extras", k)


def top_exclusion(lines: DataFrame, pizza_toppings: DataFrame, k: int = 1) -> DataFrame:
    """Most common exclusions cell, counting whole cells."""
    return top_cell(lines, pizza_toppings, "exclusions", k)


def top_extra_as_asked(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The topping most often added, counting each id inside lists."""
    return top_listed_topping(lines, pizza_toppings, "extras")


def top_exclusion_as_asked(lines: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The topping most often left off, counting each id inside lists."""
    return top_listed_topping(lines, pizza_toppings, "exclusions")


def _topping_uses(lines: DataFrame, recipes: DataFrame, *keys: Column) -> DataFrame:
    """Uses of each topping id by ``lines``, per value of ``keys``: recipe toppings not excluded, plus every extra.

    Lines are compacted to counts per (product, exclusions, extras) before anything is
    exploded, so the cost follows the number of distinct customisations rather than the
    number of pizzas.
    """
    kept = [F.col(c) for c in ("pizza_id", "exclusions", "extras")]
    combos = lines.groupBy(*keys, *kept).agg(F.count(F.lit(1)).alias("_lines"))
    standard = recipes.groupBy("pizza_id").agg(F.collect_set("topping_id").alias("_standard"))
    used = F.concat(
        F.coalesce(F.array_except("_standard", id_list("exclusions")), F.array().cast("array<bigint>")), id_list("extras")
    )
    exploded = combos.join(standard, "pizza_id", "left").withColumn("topping_id", F.explode(used))
    names = [c for c in combos.columns if c not in ("pizza_id", "exclusions", "extras", "_lines")]
    return exploded.groupBy("topping_id", *names).agg(F.sum("_lines").alias("quantity"))


def topping_usage(lines: DataFrame, runs: DataFrame, recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Toppings used by delivered pizzas: recipe toppings not excluded, plus every extra."""
    uses = _topping_uses(delivered_lines(lines, runs), recipes)
    return uses.join(pizza_toppings, "topping_id", "inner").select("topping_id", "topping_name", "quantity")


def topping_stock_forecast(
    lines: DataFrame, runs: DataFrame, recipes: DataFrame, pizza_toppings: DataFrame, weeks: int = 4
) -> DataFrame:
    """Expected uses of every topping on each of the seven days after the last delivered order.

    The forecast of a day is the mean of the topping's uses on the same weekday of the last
    ``weeks`` weeks; days without uses count as 0, so every topping has seven rows.

    The last day is found first, from two columns, so only the latest weeks are
    cleaned, joined and exploded.
    """
    order_date = F.to_date("order_time")
    last_day = delivered_lines(lines.select("order_id", "order_time"), runs).select(F.max(order_date)).scalar()
    start = F.date_sub(last_day, 7 * weeks - 1)
    recent = delivered_lines(lines.where(F.col("order_time") >= start.cast("timestamp_ntz")), runs)
    uses = _topping_uses(recent, recipes, order_date.alias("used_on"))
    # The first date after the last day that falls on the same weekday.
    ahead = F.pmod(F.datediff("used_on", last_day) - 1, F.lit(7)) + 1
    expected = uses.groupBy("topping_id", F.date_add(last_day, ahead).alias("forecast_date")).agg(
        (F.sum("quantity") / weeks).alias("_mean")
    )
    days = pizza_toppings.where(last_day.isNotNull()).select(
        "topping_id", F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, 7))).alias("forecast_date"), "topping_name"
    )
    return days.join(expected, ["topping_id", "forecast_date"], "left").select(
        "topping_id", "forecast_date", "topping_name", F.coalesce("_mean", F.lit(0.0)).alias("quantity")
    )


def kitchen_tickets(
    lines: DataFrame,
    pizza_names: DataFrame,
    recipes: DataFrame,
    pizza_toppings: DataFrame,
    name_length: int = 20,
    separator: str = " , ",
) -> DataFrame:
    """One readable ticket per ordered pizza: its name, what to leave off, what to add and all that goes on it.

    Extras are listed once per mention, exclusions once; ids that are not in
    ``pizza_toppings`` are skipped and an empty list is NULL.

    Lists become names inside each row, through one map of all topping names, so lines are
    neither split into rows nor put together again.
    """
    entry = F.struct("topping_id", F.substring("topping_name", 1, name_length))
    names = pizza_toppings.select(F.map_from_entries(F.collect_list(entry))).scalar()
    standard = recipes.groupBy("pizza_id").agg(F.collect_set("topping_id").alias("_standard"))
    card = lines.join(pizza_names, "pizza_id", "left").join(standard, "pizza_id", "left").withColumn("_names", names)

    def known(ids: Column) -> Column:
        return F.array_sort(F.filter(ids, lambda i: F.map_contains_key("_names", i)))

    def listed(ids: Column) -> Column:
        return F.nullif(F.array_join(F.transform(ids, lambda i: F.element_at("_names", i)), separator), F.lit(""))

    card = card.withColumns({"_off": known(F.array_distinct(id_list("exclusions"))), "_add": known(id_list("extras"))})
    standard_left = F.coalesce(F.array_except(known(F.col("_standard")), "_off"), F.array().cast("array<bigint>"))
    return card.select(
        "order_id",
        "customer_id",
        "pizza_id",
        "order_time",
        "pizza_name",
        listed(F.col("_off")).alias("leave_off"),
        listed(F.col("_add")).alias("add_on"),
        listed(F.array_sort(F.concat(standard_left, "_add"))).alias("ingredients"),
    )


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

STANDARD_INGREDIENTS_SQL = f"""WITH {DELIVERY_TABLES_SQL}
SELECT r.pizza_id, string_agg(substring(t.topping_name, 1, 20), ' , ' ORDER BY r.topping_id) AS toppings
FROM recipes r JOIN pizza_toppings t ON r.topping_id = t.topping_id GROUP BY r.pizza_id"""

_TOP_CELL = """WITH {tables},
winner AS (SELECT rtrim({c}) AS cell, count(*) AS n FROM lines WHERE {c} IS NOT NULL AND rtrim({c}) <> ''
           GROUP BY 1 ORDER BY n DESC, cell LIMIT 1)
SELECT w.cell AS {c}, t.topping_name FROM winner w JOIN pizza_toppings t
  ON regexp_full_match(trim(w.cell), '[+-]?[0-9]+') AND TRY_CAST(trim(w.cell) AS BIGINT) = t.topping_id"""

TOP_EXTRA_SQL = _TOP_CELL.format(tables=DELIVERY_TABLES_SQL, c="extras")
TOP_EXCLUSION_SQL = _TOP_CELL.format(tables=DELIVERY_TABLES_SQL, c="exclusions")

_TOP_LISTED = """WITH {tables},
pieces AS (SELECT trim(unnest(string_split({c}, ','))) AS piece FROM lines WHERE {c} IS NOT NULL),
ids AS (SELECT CAST(piece AS BIGINT) AS topping_id FROM pieces WHERE regexp_full_match(piece, '[+-]?[0-9]+'))
SELECT CAST(t.topping_id AS VARCHAR) AS {c}, t.topping_name FROM ids JOIN pizza_toppings t ON ids.topping_id = t.topping_id
GROUP BY t.topping_id, t.topping_name ORDER BY count(*) DESC, t.topping_id LIMIT 1"""

TOP_EXTRA_AS_ASKED_SQL = _TOP_LISTED.format(tables=DELIVERY_TABLES_SQL, c="extras")
TOP_EXCLUSION_AS_ASKED_SQL = _TOP_LISTED.format(tables=DELIVERY_TABLES_SQL, c="exclusions")

TOPPING_USAGE_SQL = f"""WITH {DELIVERY_TABLES_SQL},
dl AS (SELECT row_number() OVER () AS line_no, l.* FROM lines l WHERE l.order_id IN (SELECT order_id FROM delivered)),
excluded AS (SELECT DISTINCT line_no, CAST(trim(p) AS BIGINT) AS topping_id
             FROM (SELECT line_no, unnest(string_split(exclusions, ',')) AS p FROM dl) x
             WHERE regexp_full_match(trim(p), '[+-]?[0-9]+')),
standard AS (SELECT dl.line_no, r.topping_id FROM dl JOIN recipes r ON dl.pizza_id = r.pizza_id
             WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.line_no = dl.line_no AND e.topping_id = r.topping_id)),
added AS (SELECT line_no, CAST(trim(p) AS BIGINT) AS topping_id
          FROM (SELECT line_no, unnest(string_split(extras, ',')) AS p FROM dl) x
          WHERE regexp_full_match(trim(p), '[+-]?[0-9]+')),
uses AS (SELECT topping_id FROM standard UNION ALL SELECT topping_id FROM added)
SELECT t.topping_id, t.topping_name, count(*) AS quantity FROM uses u JOIN pizza_toppings t ON u.topping_id = t.topping_id
GROUP BY t.topping_id, t.topping_name"""

TOPPING_STOCK_FORECAST_SQL = f"""WITH {DELIVERY_TABLES_SQL},
dl AS (SELECT row_number() OVER () AS line_no, CAST(l.order_time AS DATE) AS day, l.* FROM lines l
       WHERE l.order_id IN (SELECT order_id FROM delivered)),
excluded AS (SELECT DISTINCT line_no, CAST(trim(p) AS BIGINT) AS topping_id
             FROM (SELECT line_no, unnest(string_split(exclusions, ',')) AS p FROM dl) x
             WHERE regexp_full_match(trim(p), '[+-]?[0-9]+')),
uses AS (SELECT dl.day, r.topping_id FROM dl JOIN recipes r ON dl.pizza_id = r.pizza_id
         WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.line_no = dl.line_no AND e.topping_id = r.topping_id)
         UNION ALL
         SELECT day, CAST(trim(p) AS BIGINT) FROM (SELECT day, unnest(string_split(extras, ',')) AS p FROM dl) x
         WHERE regexp_full_match(trim(p), '[+-]?[0-9]+')),
days AS (SELECT (SELECT max(day) FROM dl) + CAST(n AS INTEGER) AS forecast_date FROM range(1, 8) r(n))
SELECT t.topping_id, d.forecast_date, t.topping_name, (SELECT count(*) FROM uses u WHERE u.topping_id = t.topping_id
    AND u.day IN (d.forecast_date - 7, d.forecast_date - 14, d.forecast_date - 21, d.forecast_date - 28)) / 4.0 AS quantity
FROM pizza_toppings t CROSS JOIN days d WHERE d.forecast_date IS NOT NULL"""

_TICKET_LIST = "(SELECT string_agg(substring(t.topping_name, 1, 20), ' , ' ORDER BY u.id) FROM ({ids}) u JOIN pizza_toppings t ON t.topping_id = u.id)"
_IDS = "SELECT {d} TRY_CAST(trim(p) AS BIGINT) AS id FROM (SELECT unnest(string_split(c.{c}, ',')) AS p) x WHERE regexp_full_match(trim(p), '[+-]?[0-9]+')"
_OFF = _IDS.format(d="DISTINCT", c="exclusions")
_ADD = _IDS.format(d="", c="extras")
_ALL = f"SELECT r.topping_id AS id FROM recipes r WHERE r.pizza_id = c.pizza_id AND r.topping_id NOT IN ({_OFF}) UNION ALL {_ADD}"

KITCHEN_TICKETS_SQL = f"""WITH {DELIVERY_TABLES_SQL},
cards AS (SELECT c.pizza_id, c.exclusions, c.extras, {_TICKET_LIST.format(ids=_OFF)} AS leave_off,
            {_TICKET_LIST.format(ids=_ADD)} AS add_on, {_TICKET_LIST.format(ids=_ALL)} AS ingredients
          FROM (SELECT DISTINCT pizza_id, exclusions, extras FROM lines) c)
SELECT l.order_id, l.customer_id, l.pizza_id, l.order_time, n.pizza_name, c.leave_off, c.add_on, c.ingredients
FROM lines l JOIN cards c ON l.pizza_id IS NOT DISTINCT FROM c.pizza_id AND l.exclusions = c.exclusions AND l.extras = c.extras
LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id"""
