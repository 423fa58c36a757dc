"""How busy couriers are: deliveries on the road at once, idle time between deliveries, and speed trends."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.numeric import speed_kmh
from kitchenledger.functions.timecalc import seconds_between
from kitchenledger.operators.cleaning import BLANK_PICKUP, DELIVERY_TABLES_SQL, TYPE_DELIVERIES_SQL, delivered_runs
from kitchenledger.operators.delivery import DELIVERY_SPEED_SQL


def has_pickup(column: str = "pickup_time"):
    """A pickup time is usable when it is known and not the day that stands for a missing time."""
    return F.coalesce(F.col(column) != F.lit(BLANK_PICKUP).cast("timestamp_ntz"), F.lit(False))


def hourly_fleet_peak(runs: DataFrame) -> DataFrame:
    """Most deliveries on the road at the moment of any pickup of each clock hour, and the hour's pickups.

    A delivery is on the road from ``pickup_time`` for ``duration`` minutes.

    Starts and ends are summed per second and added up inside each hour; the number on the
    road when an hour begins comes from the day's hourly totals.  A delivery that goes on past
    midnight starts anew there.  So no task has to sort more than one hour's 3,600 seconds or one day's hours.
    """
    known = delivered_runs(runs).where(has_pickup() & (F.col("duration") > 0))
    end = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    edges = F.array(
        F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("pickup")),
        F.struct(end.alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("pickup")),
    )
    first_day = F.to_date("pickup_time")
    later_days = F.filter(F.sequence(first_day, F.to_date(end)), lambda day: day > first_day)
    midnights = F.transform(
        later_days, lambda day: F.struct(day.cast("timestamp_ntz").alias("at"), F.lit(1).alias("change"), F.lit(0).alias("pickup"))
    )
    moments = known.select(F.inline(F.concat(edges, midnights))).groupBy("at").agg(F.sum("change").alias("change"), F.sum("pickup").alias("pickups"))
    hours = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = moments.withColumn("hour_start", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    moments = moments.withColumn("on_road", F.sum("change").over(hours))
    per_hour = moments.groupBy("hour_start").agg(
        F.sum("pickups").alias("pickups"),
        F.sum("change").alias("change"),
        F.max(F.when(F.col("pickups") > 0, F.col("on_road"))).alias("peak"),
    )
    earlier = Window.partitionBy(F.to_date("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (
        per_hour.withColumn("peak_deliveries", F.col("peak") + carried)
        .where(F.col("pickups") > 0)
        .select("hour_start", "pickups", "peak_deliveries")
    )


def courier_idle_time(runs: DataFrame) -> DataFrame:
    """Minutes between a courier's first and last pickup of a day in which none of that day's deliveries is under way.

    A delivery runs for ``duration`` whole minutes from the minute of its pickup.  Overlapping
    deliveries are merged, so idle time is never negative.

    Deliveries picked up in the same minute are first reduced to the longest, so a courier's
    day has at most 1,440 rows.
    """
    known = delivered_runs(runs).where(F.col("runner_id").isNotNull() & has_pickup())
    minute = F.hour("pickup_time") * 60 + F.minute("pickup_time")
    day = ["runner_id", "delivery_date"]
    length = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0)).cast("bigint")
    starts = known.groupBy("runner_id", F.to_date("pickup_time").alias("delivery_date"), minute.alias("start")).agg(
        F.count(F.lit(1)).alias("runs"), F.max(length).alias("length")
    )
    earlier = Window.partitionBy(*day).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    busy_until = F.max(F.col("start") + F.col("length")).over(earlier)
    gaps = starts.withColumn("idle", F.greatest(F.col("start") - busy_until, F.lit(0)))
    return gaps.groupBy(*day).agg(F.sum("runs").alias("deliveries"), F.sum("idle").alias("idle_minutes"))


TREND_ORIGIN = datetime.datetime(2020, 1, 1)


def courier_speed_trend(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean speed of each courier's deliveries and its trend in km/h per 30 days, above 0 when they get faster.

    The trend is the slope of the least-squares line of speed against pickup time; NULL
    when all pickups share one time.  One aggregation, partial in every task.
    """
    known = delivered_runs(runs).where(F.col("runner_id").isNotNull() & has_pickup())
    timed = known.join(lines.select("order_id"), "order_id", "left_semi").select(
        "runner_id", "pickup_time", speed_kmh("distance", "duration").alias("speed_kmh")
    )
    timed = timed.where(F.col("speed_kmh").isNotNull())
    months = seconds_between(F.lit(TREND_ORIGIN).cast("timestamp_ntz"), "pickup_time") / (30 * 86400)
    return timed.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.regr_slope("speed_kmh", months).alias("trend_kmh"),
    )


# Expected-result SQL (DuckDB dialect) over the raw tables, used by the tests.

HOURLY_FLEET_PEAK_SQL = f"""WITH {DELIVERY_TABLES_SQL},
trips AS (SELECT pickup_time AS a, pickup_time + to_minutes(CAST(duration AS BIGINT)) AS b FROM delivered
          WHERE duration > 0 AND pickup_time <> TIMESTAMP '1900-01-01'),
starts AS (SELECT a, count(*) AS pickups FROM trips GROUP BY a),
busy AS (SELECT s.a, any_value(s.pickups) AS pickups, count(*) AS on_road FROM starts s JOIN trips t ON t.a <= s.a AND s.a < t.b GROUP BY s.a)
SELECT date_trunc('hour', a) AS hour_start, CAST(sum(pickups) AS BIGINT) AS pickups, max(on_road) AS peak_deliveries FROM busy GROUP BY 1"""

# Counts the idle minutes one by one.
COURIER_IDLE_TIME_SQL = f"""WITH {DELIVERY_TABLES_SQL},
trips AS (SELECT runner_id, CAST(pickup_time AS DATE) AS day, hour(pickup_time) * 60 + minute(pickup_time) AS a,
            greatest(coalesce(duration, 0), 0) AS n FROM delivered
          WHERE runner_id IS NOT NULL AND pickup_time <> TIMESTAMP '1900-01-01'),
days AS (SELECT runner_id, day, count(*) AS deliveries, min(a) AS lo, max(a) AS hi FROM trips GROUP BY 1, 2),
minutes AS (SELECT runner_id, day, unnest(range(lo, hi)) AS m FROM days),
idle AS (SELECT runner_id, day, count(*) AS n FROM minutes x WHERE NOT EXISTS (
           SELECT 1 FROM trips t WHERE t.runner_id = x.runner_id AND t.day = x.day AND t.a <= x.m AND x.m < t.a + t.n) GROUP BY 1, 2)
SELECT d.runner_id, d.day AS delivery_date, d.deliveries, coalesce(i.n, 0) AS idle_minutes
FROM days d LEFT JOIN idle i ON i.runner_id = d.runner_id AND i.day = d.day"""

COURIER_SPEED_TREND_SQL = f"""SELECT s.runner_id, count(*) AS deliveries, avg(s.speed_kmh) AS avg_speed_kmh,
  CASE WHEN min(r.pickup_time) < max(r.pickup_time)
       THEN regr_slope(s.speed_kmh, epoch(r.pickup_time - TIMESTAMP '2021-01-01') / 2592000.0) END AS trend_kmh
FROM ({DELIVERY_SPEED_SQL}) s JOIN ({TYPE_DELIVERIES_SQL}) r ON s.order_id = r.order_id
WHERE s.runner_id IS NOT NULL AND s.speed_kmh IS NOT NULL AND r.pickup_time <> TIMESTAMP '1900-01-01' GROUP BY s.runner_id"""
