"""Station temperature statistics: mergeable summaries, means, yearly means and series.

The central table is the *summary*: per key (a station, or a station and year) the
sum and count of valid TMIN values and of valid TMAX values.  Summaries add, so
they can be computed per file, per run or per micro-batch and merged later;
means are derived from merged sums and counts, never averaged.

Every aggregation here is a hash aggregate with a map-side partial step, so a
station holding a large share of all readings costs one partial row per task
rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteorank.functions.values import (TEMPERATURE_ELEMENTS, TMAX, TMIN, exact_mean,
                                        float_value, int_value, truncated_mean, year_value)

SUMMARY_COLUMNS = ("min_sum", "min_count", "max_sum", "max_count")
TRUNCATE = "truncate"
EXACT = "exact"


def counted_readings(readings: DataFrame, with_year: bool = False) -> DataFrame:
    """TMIN and TMAX rows whose value is a 32-bit integer, with ``value`` added, and with
    ``year`` added and required to be valid when ``with_year``."""
    df = (readings
          .where(F.col("element").isin(list(TEMPERATURE_ELEMENTS)))
          .withColumn("value", int_value("value_raw"))
          .where(F.col("value").isNotNull()))
    if with_year:
        df = df.withColumn("year", year_value("obs_date")).where(F.col("year").isNotNull())
    return df


def summarize(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum and count TMIN and TMAX values per key; an absent element gives 0 and 0."""
    is_min = F.col("element") == TMIN
    is_max = F.col("element") == TMAX
    value = F.col("value").cast("long")
    zero = F.lit(0).cast("long")
    return counted.groupBy(*keys).agg(
        F.sum(F.when(is_min, value).otherwise(zero)).alias("min_sum"),
        F.count_if(is_min).alias("min_count"),
        F.sum(F.when(is_max, value).otherwise(zero)).alias("max_sum"),
        F.count_if(is_max).alias("max_count"),
    )


def station_summaries(readings: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Summary of valid integer TMIN and TMAX readings per ``keys`` (by default per
    station).  A ``year`` key is the year of the observation date, and rows without
    a valid year are then left out."""
    return summarize(counted_readings(readings, with_year="year" in keys), list(keys))


def station_year_summaries(readings: DataFrame) -> DataFrame:
    """Per-station-and-year summary; rows without a valid year are left out."""
    return summarize(counted_readings(readings, with_year=True), ["station_id", "year"])


def merge_summaries(summaries: Sequence[DataFrame] | DataFrame,
                    keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Add separately computed summaries key by key.

    Accepts one DataFrame (rows that repeat a key are added) or several, which are
    unioned by column name first.  The result does not depend on how rows were
    split between inputs.
    """
    if isinstance(summaries, DataFrame):
        summaries = [summaries]
    cols = [*keys, *SUMMARY_COLUMNS]
    union = summaries[0].select(*cols)
    for other in summaries[1:]:
        union = union.unionByName(other.select(*cols))
    return union.groupBy(*keys).agg(
        *[F.sum(F.col(c).cast("long")).alias(c) for c in SUMMARY_COLUMNS])


def means_from_summaries(summaries: DataFrame, keys: Sequence[str] = ("station_id",),
                         mode: str = TRUNCATE) -> DataFrame:
    """Mean TMIN and TMAX per key.  Both are null unless both counts are positive.

    ``mode='truncate'`` divides integers and truncates toward zero; ``'exact'``
    keeps the fraction.
    """
    complete = (F.col("min_count") > 0) & (F.col("max_count") > 0)
    if mode == TRUNCATE:
        mean_min, mean_max = (truncated_mean("min_sum", "min_count"),
                              truncated_mean("max_sum", "max_count"))
    elif mode == EXACT:
        mean_min, mean_max = (exact_mean("min_sum", "min_count"),
                              exact_mean("max_sum", "max_count"))
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'truncate' or 'exact'")
    return summaries.select(*keys,
                            F.when(complete, mean_min).alias("mean_tmin"),
                            F.when(complete, mean_max).alias("mean_tmax"))


def station_mean_min_max(readings: DataFrame, mode: str = TRUNCATE) -> DataFrame:
    """Mean minimum and maximum temperature per station over valid integer readings."""
    return means_from_summaries(station_summaries(readings), ["station_id"], mode)


def station_mean_tmax(readings: DataFrame) -> DataFrame:
    """Mean of every TMAX value that parses as a number, per station."""
    return (readings
            .where(F.col("element") == TMAX)
            .withColumn("value", float_value("value_raw"))
            .where(F.col("value").isNotNull())
            .groupBy("station_id")
            .agg(F.avg("value").alias("mean_tmax")))


def complete_years(year_summaries: DataFrame) -> DataFrame:
    """Station-years with both a counted TMIN and a counted TMAX."""
    return year_summaries.where((F.col("min_count") > 0) & (F.col("max_count") > 0))


def station_year_means(readings: DataFrame, mode: str = TRUNCATE) -> DataFrame:
    """Mean TMIN and TMAX per station and year, for years that have both elements."""
    return year_means_from_summaries(station_year_summaries(readings), mode)


def year_means_from_summaries(year_summaries: DataFrame, mode: str = TRUNCATE) -> DataFrame:
    return means_from_summaries(complete_years(year_summaries), ["station_id", "year"], mode)


def yearly_anomalies(year_means: DataFrame) -> DataFrame:
    """How far each year's temperatures lay from every station's own long-term mean.

    ``year_means`` has station_id, year, mean_tmin and mean_tmax.  A station's normal is
    the mean of its yearly means; stations with a single year have none and are left out.
    Returns year, n_stations, and the mean over them of their distance from their normal.
    """
    own = Window.partitionBy("station_id")
    compared = year_means.select(
        "year", F.count(F.lit(1)).over(own).alias("n_years"),
        *[(F.col(f"mean_{c}") - F.avg(f"mean_{c}").over(own)).alias(c) for c in ("tmin", "tmax")])
    return (compared.where("n_years > 1").groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_stations"), F.avg("tmin").alias("tmin_anomaly"),
                 F.avg("tmax").alias("tmax_anomaly")))


#: Keeps each quantile's error far below one percent, for thousands of stations at once.
SKETCH_SIZE = 1000


def temperature_sketches(readings: DataFrame) -> DataFrame:
    """A quantile sketch of the valid values per station, element and yearly file.

    Sketches merge, so a new file adds its own rows and the old ones stay as they are.
    """
    return (counted_readings(readings).groupBy("source_file", "station_id", "element")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.kll_sketch_agg_bigint(F.col("value").cast("long"), SKETCH_SIZE).alias("sketch")))


def temperature_quantiles(sketches: DataFrame) -> DataFrame:
    """Exact number, and estimated 5%, 50% and 95% points, of the values per station and
    element, from stored sketches."""
    merged = sketches.groupBy("station_id", "element").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    point = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int")
    return merged.select("station_id", "element", "n_values", point(0.05).alias("p05"),
                         point(0.5).alias("p50"), point(0.95).alias("p95"))


def series_from_year_summaries(year_summaries: DataFrame, mode: str = TRUNCATE) -> DataFrame:
    """One row per station: its complete years ascending as ``(year, mean_tmin, mean_tmax)``.

    A station whose years are all incomplete gets an empty series, and an incomplete
    year never hides later ones.  The list is collected from already aggregated
    station-years, so its length is bounded by the number of years.
    """
    means = means_from_summaries(year_summaries, ["station_id", "year"], mode)
    point = F.when(F.col("mean_tmin").isNotNull(),
                   F.struct(F.col("year").cast("int").alias("year"),
                            F.col("mean_tmin"), F.col("mean_tmax")))
    return (means.groupBy("station_id")
            .agg(F.array_sort(F.collect_list(point)).alias("series")))


def station_series(readings: DataFrame, mode: str = TRUNCATE) -> DataFrame:
    """Yearly mean series per station over valid readings with a valid year."""
    return series_from_year_summaries(station_year_summaries(readings), mode)


def secondary_sort(df: DataFrame, group: str = "station_id", order: str = "year",
                   num_partitions: int | None = None) -> DataFrame:
    """Lay rows out so each group lies in one partition as one run ordered by ``order``.

    One hash exchange on the group key and a sort inside each partition; there is no
    global sort.
    """
    parted = (df.repartition(num_partitions, group) if num_partitions
              else df.repartition(group))
    return parted.sortWithinPartitions(group, order)


def incomplete_station_years(readings: DataFrame) -> DataFrame:
    """Station-years with counted readings of only one of TMIN and TMAX, naming the
    missing element and counting the rows present."""
    summaries = station_year_summaries(readings)
    only_max = (F.col("min_count") == 0) & (F.col("max_count") > 0)
    only_min = (F.col("max_count") == 0) & (F.col("min_count") > 0)
    return (summaries.where(only_max | only_min)
            .select("station_id", F.col("year").cast("int").alias("year"),
                    F.when(only_max, F.lit(TMIN)).otherwise(F.lit(TMAX)).alias("missing_element"),
                    (F.col("min_count") + F.col("max_count")).alias("n_present")))


def exact_station_count_by_year(readings: DataFrame) -> DataFrame:
    """Distinct reporting stations per observation year, of any element.

    Distinct ``(year, station)`` pairs are formed first with a partial step, so a
    station with many readings costs one row per task and year.
    """
    pairs = (readings.withColumn("year", year_value("obs_date"))
             .where(F.col("year").isNotNull())
             .select("year", "station_id").distinct())
    return pairs.groupBy("year").agg(F.count(F.lit(1)).alias("n_stations"))


def station_count_by_year(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct reporting stations per observation year (HyperLogLog).

    The default sketch has a relative standard deviation of 0.8%, and counts small years
    almost exactly, so the error stays within 3% at 99% confidence.  Each task keeps one fixed-size sketch per year, so memory does
    not grow with the number of stations.
    """
    return (readings.withColumn("year", year_value("obs_date"))
            .where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("station_id", sketch_bits))
                 .alias("n_stations")))
