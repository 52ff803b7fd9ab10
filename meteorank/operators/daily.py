"""One row per station and day from raw readings, and what builds on it.

Readings arrive more than once: repeated, or corrected by a later file.  A day's value of
an element is the valid reading that was loaded last, so every report below counts each
day once.  All of it is hash aggregation and windows within a station, whose rows are
bounded by the days on which it reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteorank.functions.values import TMAX, TMIN, date_value, int_value

ELEMENTS = (TMIN, TMAX, "PRCP", "SNOW", "SNWD", "TOBS")
#: Stands for a missing reading in daily values.
MISSING = -9999

OTHER_ELEMENT = "other_element"
BAD_VALUE = "bad_value"
BAD_DATE = "bad_date"

#: Tenths of a degree from the station's usual temperature of the month.
SPELL_DEPARTURE = 50
SPELL_DAYS = 3

#: The coldest and the warmest air ever measured near the ground, in tenths of a degree.
COLDEST, WARMEST = -894, 577
#: A one-day jump of so many tenths of a degree and back again is an error.
SPIKE = 250
#: An instrument that shows one value on so many days in a row is stuck.
STUCK_DAYS = 20

IMPOSSIBLE = "impossible"
INCONSISTENT = "inconsistent"
SPIKED = "spike"
STUCK = "stuck"


def judged_daily_readings(readings: DataFrame) -> DataFrame:
    """All readings with their ``day``, their integer ``value`` and the ``reason`` for which
    a row can't become a daily value, null if it can."""
    judged = readings.withColumn("day", date_value("obs_date")).withColumn(
        "value", int_value("value_raw"))
    known = F.coalesce(F.col("element").isin(*ELEMENTS), F.lit(False))
    return judged.withColumn("reason", F.when(~known, F.lit(OTHER_ELEMENT))
                             .when(F.col("value").isNull(), F.lit(BAD_VALUE))
                             .when(F.col("day").isNull(), F.lit(BAD_DATE)))


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task; Spark chooses how many tasks if none are given."""
    return rows.repartition(*keys) if tasks is None else rows.repartition(tasks, *keys)


def daily_observations(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(station_id, obs_date, tmin, tmax, prcp, snow, snwd, tobs)`` per station and day.

    Each value is that of the valid reading loaded last, the greatest if several were
    loaded together, and null if there is none.  Readings are dealt out by station and day
    before they are compared, so no task holds the days of its whole input.  ``tasks`` sets
    to how many.
    """
    def latest(element: str) -> Column:
        newest = F.max(F.when(F.col("element") == element, F.struct("loaded_at", "value")))
        return newest["value"].alias(element.lower())

    counted = (judged_daily_readings(readings).where(F.col("reason").isNull())
               .select("station_id", F.col("day").alias("obs_date"), "element", "value", "loaded_at"))
    return (dealt(counted, tasks, "station_id", "obs_date").groupBy("station_id", "obs_date")
            .agg(*[latest(element) for element in ELEMENTS]))


def without_missing(value: str) -> Column:
    """A daily value, or null where it stands for a missing reading."""
    return F.when(F.col(value) != MISSING, F.col(value))


def temperature_spells(daily: DataFrame, departure: int = SPELL_DEPARTURE,
                       days: int = SPELL_DAYS) -> DataFrame:
    """Runs of at least ``days`` dates on which a station was ``departure`` warmer (by its
    maximum) or colder (by its minimum) than its usual mean of the calendar month.

    Returns station_id, kind ('hot' or 'cold'), first_day, last_day, n_days and peak.
    """
    # Cold is hot with the sign turned, so both kinds share one comparison.
    values = F.create_map(F.lit("hot"), without_missing("tmax").cast("long"),
                          F.lit("cold"), -without_missing("tmin").cast("long"))
    judged = (daily.select("station_id", "obs_date", F.explode(values).alias("kind", "value"))
              .where(F.col("value").isNotNull()))
    usual = Window.partitionBy("station_id", "kind", F.month("obs_date"))
    total, n = F.sum("value").over(usual), F.count("value").over(usual)
    # Compared as integers times the number of days, so no rounding decides.
    extreme = judged.withColumn("excess", (F.col("value") - departure) * n - total).where("excess >= 0")
    in_order = Window.partitionBy("station_id", "kind").orderBy("obs_date")
    # Consecutive dates keep the same distance from their number in the sequence.
    run = F.date_sub("obs_date", F.row_number().over(in_order))
    return (extreme.withColumn("run", run).groupBy("station_id", "kind", "run")
            .agg(F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"),
                 F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.max("value").alias("peak"))
            .where(F.col("n_days") >= days)
            .select("station_id", "kind", "first_day", "last_day", "n_days",
                    F.when(F.col("kind") == "hot", F.col("peak")).otherwise(-F.col("peak"))
                    .cast("int").alias("peak")))


def judged_temperatures(daily: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(station_id, obs_date, element, value, reason)`` per daily TMIN and TMAX: a row for
    each reason why the value can't be right, or one row without a reason.

    A value no thermometer can have shown is ``impossible`` and counts as missing for the
    others: ``inconsistent`` for a minimum above the day's maximum, ``spike`` for a value far
    above or far below both the day before and the day after, and ``stuck`` for one that
    repeats over many days in a row, days without a value left out.  ``tasks`` sets to how
    many tasks the stations are dealt.
    """
    def possible(value: str) -> Column:
        return F.when(F.col(value).between(COLDEST, WARMEST), F.col(value))

    crossed = F.coalesce(possible("tmin") > possible("tmax"), F.lit(False))
    values = F.array(*[F.struct(F.lit(name).alias("element"), F.col(name.lower()).alias("value"),
                                possible(name.lower()).alias("usable")) for name in (TMIN, TMAX)])
    rows = (daily.select("station_id", "obs_date", crossed.alias("crossed"), F.inline(values))
            .where(F.col("value").isNotNull()).withColumn("is_usable", F.col("usable").isNotNull()))
    # Impossible values form series of their own, so they are no one's neighbours.
    series = ["station_id", "element", "is_usable"]
    rows = dealt(rows, tasks, *series)
    in_order = Window.partitionBy(*series).orderBy("obs_date")

    def neighbour(days: int) -> Column:
        at = F.lag("obs_date", -days).over(in_order)
        return F.when(at == F.date_add("obs_date", days), F.lag("usable", -days).over(in_order))

    is_first = F.coalesce(F.col("usable") != F.lag("usable").over(in_order), F.lit(True))
    rows = rows.select("*", neighbour(-1).alias("before"), neighbour(1).alias("after"), is_first.alias("is_first"))
    # The first of equal values looks ahead and tells the others, so all steps keep to one order
    # and rows are sorted once.
    rows = rows.withColumn("run", F.count_if("is_first").over(in_order))
    is_long = F.coalesce(F.lead("run", STUCK_DAYS - 1).over(in_order) == F.col("run"), F.lit(False))
    rows = rows.withColumn("is_long", F.when(F.col("is_first"), is_long))
    rows = rows.withColumn("is_stuck", F.last("is_long", ignorenulls=True).over(in_order))
    jumps = [F.col("usable") - F.col(day) for day in ("before", "after")]
    # Without a value on either side there is no telling.
    spiked = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(),
                    (F.least(*jumps) >= SPIKE) | (F.greatest(*jumps) <= -SPIKE))
    reasons = F.array_compact(F.array(
        F.when(~F.col("is_usable"), F.lit(IMPOSSIBLE)), F.when(F.col("crossed"), F.lit(INCONSISTENT)),
        F.when(spiked, F.lit(SPIKED)), F.when(F.col("is_stuck"), F.lit(STUCK))))
    return rows.select("station_id", "obs_date", "element", "value", F.explode_outer(reasons).alias("reason"))


def monthly_climate(daily: DataFrame) -> DataFrame:
    """Per station and month: mean and extreme temperatures, frost days and rainfall, with
    the number of days each rests on."""
    clean = daily.select("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"),
                         *[without_missing(c).alias(c) for c in ("tmin", "tmax", "prcp")])
    return clean.groupBy("station_id", "year", "month").agg(
        F.count("tmin").alias("n_tmin"), F.avg("tmin").alias("mean_tmin"),
        F.min("tmin").alias("lowest_tmin"), F.count_if(F.col("tmin") < 0).alias("n_frost_days"),
        F.count("tmax").alias("n_tmax"), F.avg("tmax").alias("mean_tmax"),
        F.max("tmax").alias("highest_tmax"), F.count("prcp").alias("n_prcp"),
        F.sum(F.col("prcp").cast("long")).alias("total_prcp"))
