"""Dispatch trip report jobs. Each public job takes ``(spark, data_dir)``.

Most jobs work on the *current* reports: one row per (region, trip_date),
the latest report winning, so resends and corrections are not double
counted. Windows here partition by region over at most one row per day, so
their size is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import strip_white, trim_white, weekday_label
from tallyframe.functions.time import month_start, utc_date, week_start
from tallyframe.operators.dedup import latest_per_key
from tallyframe.operators.ranking import top_k_per_group
from tallyframe.operators.relational import sum_by_keys
from tallyframe.sinks import add_rows
from tallyframe.sources import tables

REPORT_COLUMNS = ["region", "trip_date", "vehicles", "trips", "reported_at"]


def current_reports(trips: DataFrame) -> DataFrame:
    """One report per (region, trip_date): latest reported_at, then greater trips, then vehicles."""
    dated = trips.where(F.col("trip_date").isNotNull()).select(*REPORT_COLUMNS)
    return latest_per_key(dated, ["region", "trip_date"], ["reported_at", "trips", "vehicles"], REPORT_COLUMNS)


def current_trip_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one current report per region and day; later reports and corrections replace earlier ones."""
    return current_reports(tables.trips(spark, data_dir))


def weekday_totals(trips: DataFrame) -> DataFrame:
    """64-bit trip and vehicle sums per (region, weekday) over every dated row."""
    dated = trips.where(F.col("trip_date").isNotNull()).withColumn("weekday", weekday_label("trip_date"))
    return sum_by_keys(dated, ["region", "weekday"], ["trips", "vehicles"])


def region_weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips and vehicles reported per region and day of the week."""
    return weekday_totals(tables.trips(spark, data_dir))


def monthly_totals(current: DataFrame) -> DataFrame:
    """Per (region, month) of current reports: trip and vehicle sums and report count."""
    return (
        current.withColumn("month", month_start(F.col("trip_date")))
        .groupBy("region", "month")
        .agg(F.sum(F.col("trips").cast("bigint")).alias("trips"),
             F.sum(F.col("vehicles").cast("bigint")).alias("vehicles"),
             F.count(F.lit(1)).alias("days"))
    )


def region_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and vehicle-days per region from the current reports."""
    return monthly_totals(current_reports(tables.trips(spark, data_dir)))


def weekday_share(current: DataFrame) -> DataFrame:
    """Each region's trips per weekday and that weekday's share of the region's total."""
    sums = (current.where(F.col("trips").isNotNull()).withColumn("weekday", weekday_label("trip_date"))
            .groupBy("region", "weekday").agg(F.sum(F.col("trips").cast("bigint")).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy("region"))
    return sums.select("region", "weekday", "trips",
                       F.when(total != 0, F.col("trips") / total).alias("share"))


def region_weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each region's trips that falls on each day of the week."""
    return weekday_share(current_reports(tables.trips(spark, data_dir)))


def vehicle_productivity(current: DataFrame) -> DataFrame:
    """Trips per active vehicle by (region, weekday) over reports with both measures."""
    both = current.where(F.col("trips").isNotNull() & F.col("vehicles").isNotNull())
    sums = sum_by_keys(both.withColumn("weekday", weekday_label("trip_date")), ["region", "weekday"],
                       ["trips", "vehicles"])
    return sums.withColumn("trips_per_vehicle",
                           F.when(F.col("vehicles") != 0, F.col("trips") / F.col("vehicles")))


def trips_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per active vehicle by region and day of the week."""
    return vehicle_productivity(current_reports(tables.trips(spark, data_dir)))


def rolling_trips(current: DataFrame, days: int = 7) -> DataFrame:
    """Per report: trips over the region's reports dated within the trailing ``days`` days."""
    w = Window.partitionBy("region").orderBy(F.unix_date("trip_date")).rangeBetween(-(days - 1), Window.currentRow)
    return (
        current.where(F.col("trips").isNotNull())
        .select("region", "trip_date",
                F.sum(F.col("trips").cast("bigint")).over(w).alias("trips_7d"),
                F.count(F.lit(1)).over(w).cast("int").alias("days_7d"))
    )


def region_rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each region and reported day, trips over the trailing seven calendar days."""
    return rolling_trips(current_reports(tables.trips(spark, data_dir)))


def week_over_week(current: DataFrame) -> DataFrame:
    """Weekly trips per region with the previous week's total and the relative change."""
    weekly = (current.where(F.col("trips").isNotNull()).withColumn("week_start", week_start(F.col("trip_date")))
              .groupBy("region", "week_start").agg(F.sum(F.col("trips").cast("bigint")).alias("trips")))
    prev = weekly.select("region", F.date_add("week_start", 7).alias("week_start"), F.col("trips").alias("prev_trips"))
    return (
        weekly.join(prev, ["region", "week_start"], "left")
        .withColumn("change", F.when(F.col("prev_trips") != 0, F.col("trips") / F.col("prev_trips") - 1))
        .select("region", "week_start", "trips", "prev_trips", "change")
    )


def region_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips per region compared with the week before."""
    return week_over_week(current_reports(tables.trips(spark, data_dir)))


def reporting_gaps(trips: DataFrame) -> DataFrame:
    """Runs of missing days between each region's first and last reported day."""
    days = trips.where(F.col("trip_date").isNotNull()).select("region", "trip_date").distinct()
    prev = F.lag("trip_date").over(Window.partitionBy("region").orderBy("trip_date"))
    return (
        days.withColumn("_prev", prev)
        .where(F.datediff("trip_date", "_prev") > 1)
        .select("region", F.date_add("_prev", 1).alias("gap_start"), F.date_sub("trip_date", 1).alias("gap_end"),
                (F.datediff("trip_date", "_prev") - 1).cast("int").alias("n_days"))
    )


def region_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each region's daily reporting."""
    return reporting_gaps(tables.trips(spark, data_dir))


def busiest_regions(current: DataFrame, k: int = 5) -> DataFrame:
    """The k regions with the most trips in each month."""
    monthly = monthly_totals(current).where(F.col("trips").isNotNull())
    ranked = top_k_per_group(monthly, ["month"], [F.col("trips").desc(), F.col("region").asc()], k)
    return ranked.select("month", F.col("rank").cast("int"), "region", "trips")


def top_regions_per_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k busiest regions of every month."""
    return busiest_regions(current_reports(tables.trips(spark, data_dir)), k)


_CUBE_NAMES = {0: "region+month+weekday", 1: "region+month", 2: "region+weekday", 3: "region",
               4: "month+weekday", 5: "month", 6: "weekday", 7: "all"}


def trip_cube(current: DataFrame) -> DataFrame:
    """Trip sums over all eight subsets of {region, month, weekday}, named by the kept dimensions."""
    dims = current.select("region", month_start(F.col("trip_date")).alias("month"),
                          weekday_label("trip_date").alias("weekday"), "trips")
    names = F.create_map(*[x for gid, name in _CUBE_NAMES.items() for x in (F.lit(gid), F.lit(name))])
    return (
        dims.cube("region", "month", "weekday")
        .agg(F.grouping_id().alias("gid"), F.sum(F.col("trips").cast("bigint")).alias("trips"))
        .select(names[F.col("gid")].alias("grouping"), "region", "month", "weekday", "trips")
    )


def trip_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip totals over every combination of region, month and weekday, with all subtotals."""
    return trip_cube(current_reports(tables.trips(spark, data_dir)))


def trip_anomalies(current: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Reports whose trips lie more than ``threshold`` population deviations from their
    region-and-weekday mean."""
    rows = current.where(F.col("trips").isNotNull()).withColumn("weekday", weekday_label("trip_date"))
    stats = rows.groupBy("region", "weekday").agg(F.avg(F.col("trips").cast("double")).alias("mean"),
                                                  F.stddev_pop(F.col("trips").cast("double")).alias("std"))
    return (
        rows.join(stats, ["region", "weekday"])
        .where((F.col("std") > 0) & (F.abs(F.col("trips") - F.col("mean")) > threshold * F.col("std")))
        .select("region", "trip_date", "trips", "mean", "std", ((F.col("trips") - F.col("mean")) / F.col("std")).alias("z"))
    )


def region_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a region's trips stray far from its usual level for that weekday."""
    return trip_anomalies(current_reports(tables.trips(spark, data_dir)))


def region_variants(trips: DataFrame) -> DataFrame:
    """Region codes equal after trimming white space and upper-casing."""
    per_code = trips.groupBy("region").agg(F.count(F.lit(1)).alias("c"))
    norm = F.upper(trim_white(F.col("region")))
    return (
        per_code.groupBy(norm.alias("normalized"))
        .agg(F.array_sort(F.collect_list("region")).alias("variants"),
             F.coalesce(F.sum(F.when(F.col("region") != norm, F.col("c"))), F.lit(0)).alias("n_rows"))
        .where(F.size("variants") >= 2)
    )


def region_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region codes that differ only by case or surrounding spaces."""
    return region_variants(tables.trips(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states a job's result over the tables registered as views under
# their own names; the tests compare the Spark job with it.

_LABEL = "['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(trip_date) + 1]"
_CURRENT = """SELECT region, trip_date,
  arg_max(vehicles, (reported_at, trips IS NOT NULL, coalesce(trips, 0), vehicles IS NOT NULL, coalesce(vehicles, 0))) AS vehicles,
  arg_max(trips, (reported_at, trips IS NOT NULL, coalesce(trips, 0), vehicles IS NOT NULL, coalesce(vehicles, 0))) AS trips,
  max(reported_at) AS reported_at
FROM trips WHERE trip_date IS NOT NULL GROUP BY region, trip_date"""

CURRENT_TRIP_REPORTS_SQL = _CURRENT

REGION_WEEKDAY_TOTALS_SQL = f"""
SELECT region, {_LABEL} AS weekday, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM trips WHERE trip_date IS NOT NULL GROUP BY 1, 2"""

REGION_MONTHLY_TOTALS_SQL = f"""
SELECT region, CAST(date_trunc('month', trip_date) AS DATE) AS month, CAST(sum(trips) AS BIGINT) AS trips,
  CAST(sum(vehicles) AS BIGINT) AS vehicles, count(*) AS days
FROM ({_CURRENT}) GROUP BY 1, 2"""

REGION_WEEKDAY_SHARE_SQL = f"""
WITH s AS (SELECT region, {_LABEL} AS weekday, CAST(sum(trips) AS BIGINT) AS trips
           FROM ({_CURRENT}) WHERE trips IS NOT NULL GROUP BY 1, 2)
SELECT region, weekday, trips,
  CASE WHEN sum(trips) OVER (PARTITION BY region) <> 0 THEN trips / sum(trips) OVER (PARTITION BY region) END AS share
FROM s"""

TRIPS_PER_VEHICLE_SQL = f"""
SELECT region, {_LABEL} AS weekday, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(vehicles) AS BIGINT) AS vehicles,
  CASE WHEN sum(vehicles) <> 0 THEN sum(trips) / sum(vehicles) END AS trips_per_vehicle
FROM ({_CURRENT}) WHERE trips IS NOT NULL AND vehicles IS NOT NULL GROUP BY 1, 2"""

REGION_ROLLING_7DAY_TRIPS_SQL = f"""
WITH c AS (SELECT * FROM ({_CURRENT}) WHERE trips IS NOT NULL)
SELECT a.region, a.trip_date, CAST(sum(b.trips) AS BIGINT) AS trips_7d, CAST(count(*) AS INTEGER) AS days_7d
FROM c a JOIN c b ON a.region = b.region AND b.trip_date BETWEEN a.trip_date - 6 AND a.trip_date
GROUP BY 1, 2"""

REGION_WEEK_OVER_WEEK_SQL = f"""
WITH w AS (SELECT region, CAST(date_trunc('week', trip_date) AS DATE) AS week_start, CAST(sum(trips) AS BIGINT) AS trips
           FROM ({_CURRENT}) WHERE trips IS NOT NULL GROUP BY 1, 2)
SELECT a.region, a.week_start, a.trips, p.trips AS prev_trips,
  CASE WHEN p.trips <> 0 THEN a.trips / p.trips - 1 END AS change
FROM w a LEFT JOIN w p ON p.region = a.region AND p.week_start = a.week_start - 7"""

REGION_MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT region, trip_date FROM trips WHERE trip_date IS NOT NULL),
l AS (SELECT region, trip_date, lag(trip_date) OVER (PARTITION BY region ORDER BY trip_date) AS prev FROM d)
SELECT region, prev + 1 AS gap_start, trip_date - 1 AS gap_end, CAST(trip_date - prev - 1 AS INTEGER) AS n_days
FROM l WHERE trip_date - prev > 1"""

TOP_REGIONS_PER_MONTH_SQL = f"""
SELECT month, rank, region, trips FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, region) AS INTEGER) AS rank, region, trips
  FROM (SELECT region, CAST(date_trunc('month', trip_date) AS DATE) AS month, CAST(sum(trips) AS BIGINT) AS trips
        FROM ({_CURRENT}) GROUP BY 1, 2) WHERE trips IS NOT NULL)
WHERE rank <= 5"""

TRIP_TOTALS_CUBE_SQL = f"""
WITH c AS (SELECT region, CAST(date_trunc('month', trip_date) AS DATE) AS month, {_LABEL} AS weekday, trips FROM ({_CURRENT}))
SELECT CASE grouping(region, month, weekday)
    WHEN 0 THEN 'region+month+weekday' WHEN 1 THEN 'region+month' WHEN 2 THEN 'region+weekday' WHEN 3 THEN 'region'
    WHEN 4 THEN 'month+weekday' WHEN 5 THEN 'month' WHEN 6 THEN 'weekday' ELSE 'all' END AS grouping,
  region, month, weekday, CAST(sum(trips) AS BIGINT) AS trips
FROM c GROUP BY CUBE (region, month, weekday)"""

REGION_TRIP_ANOMALIES_SQL = f"""
WITH c AS (SELECT region, trip_date, trips, {_LABEL} AS weekday FROM ({_CURRENT}) WHERE trips IS NOT NULL),
s AS (SELECT region, weekday, avg(trips) AS mean, stddev_pop(trips) AS std FROM c GROUP BY 1, 2)
SELECT region, trip_date, trips, mean, std, (trips - mean) / std AS z
FROM c JOIN s USING (region, weekday) WHERE std > 0 AND abs(trips - mean) > 3 * std"""

REGION_CODE_VARIANTS_SQL = """
WITH r AS (SELECT region, upper(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) AS normalized FROM trips)
SELECT normalized, list_sort(list(DISTINCT region)) AS variants, count(*) FILTER (WHERE region <> normalized) AS n_rows
FROM r GROUP BY normalized HAVING count(DISTINCT region) >= 2"""


def merge_current_reports(spark: SparkSession, table_path: str, trips: DataFrame) -> DataFrame:
    """Merge reports into the table keyed by (region, trip_date), whose state is
    the latest report of each; merging the same input again changes nothing."""
    return add_rows(spark, table_path, current_reports(trips), current_reports)


def report_delay(trips: DataFrame) -> DataFrame:
    """Per region: dated reports, mean and greatest delay in days from the reported
    day to the UTC day of arrival, and how many reports repeat a (region, day).

    The figures size the lateness the trip stream must accept.
    """
    dated = trips.where(F.col("trip_date").isNotNull())
    delay = F.datediff(utc_date(F.col("reported_at")), F.col("trip_date"))
    per_day = dated.groupBy("region", "trip_date").agg(F.count(F.lit(1)).alias("c"))
    repeats = per_day.groupBy("region").agg(F.sum(F.col("c") - 1).alias("n_repeats"))
    stats = dated.groupBy("region").agg(F.count(F.lit(1)).alias("n_reports"),
                                        F.avg(delay.cast("double")).alias("avg_delay_days"),
                                        F.max(delay).alias("max_delay_days"))
    return stats.join(repeats, "region").select("region", "n_reports", "avg_delay_days", "max_delay_days", "n_repeats")


def trip_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late trip reports arrive and how often a day is reported again, per region."""
    return report_delay(tables.trips(spark, data_dir))


TRIP_REPORT_DELAY_SQL = """
WITH d AS (SELECT * FROM trips WHERE trip_date IS NOT NULL),
r AS (SELECT region, CAST(sum(c - 1) AS BIGINT) AS n_repeats
      FROM (SELECT region, trip_date, count(*) AS c FROM d GROUP BY 1, 2) GROUP BY 1)
SELECT region, count(*) AS n_reports,
  avg(CAST((DATE '1970-01-01' + CAST(floor(epoch(reported_at) / 86400) AS INTEGER)) - trip_date AS DOUBLE)) AS avg_delay_days,
  CAST(max((DATE '1970-01-01' + CAST(floor(epoch(reported_at) / 86400) AS INTEGER)) - trip_date) AS INTEGER) AS max_delay_days,
  max(r.n_repeats) AS n_repeats
FROM d JOIN r USING (region) GROUP BY region"""


def merged_reports(trips: DataFrame) -> DataFrame:
    """The current report per day and region, with spellings of a region's code united."""
    return current_reports(trips.withColumn("region", F.upper(strip_white("region"))))


def capacity_alerts(current: DataFrame, days: int = 28) -> DataFrame:
    """Reports whose trips per vehicle exceed all those of the region in the ``days`` days before."""
    before = Window.partitionBy("region").orderBy(F.unix_date("trip_date")).rangeBetween(-days, -1)
    load = F.col("trips_per_vehicle")
    return (
        current.where(F.col("trips").isNotNull() & (F.col("vehicles") > 0))
        .select("region", "trip_date", "trips", "vehicles", (F.col("trips") / F.col("vehicles")).alias("trips_per_vehicle"))
        .select("*", F.max(load).over(before).alias(f"max_{days}d"),
                F.count(load).over(before).cast("int").alias(f"days_{days}d"))
        .where(load > F.col(f"max_{days}d"))
    )


def region_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a region's vehicles were busier than on any of the 28 days before."""
    return capacity_alerts(merged_reports(tables.trips(spark, data_dir)))


def daily_series(current: DataFrame) -> DataFrame:
    """One row per region and day from its first to its last report, missing values interpolated by date.

    Each report looks up the nearest values on both sides of it, then fills the
    days up to the next report, so no calendar is joined.
    """
    days = Window.partitionBy("region").orderBy("trip_date")
    earlier, later = days.rowsBetween(Window.unboundedPreceding, 0), days.rowsBetween(1, Window.unboundedFollowing)
    measures = ("trips", "vehicles")
    known = {m: F.when(F.col(m).isNotNull(), F.struct(F.col("trip_date").alias("day"), F.col(m).cast("double").alias("n")))
             for m in measures}
    reports = current.select(
        "region", F.col("trip_date").alias("reported_day"), F.lead("trip_date").over(days).alias("next_day"),
        *(F.last(known[m], ignorenulls=True).over(earlier).alias(f"{m}_before") for m in measures),
        *(F.first(known[m], ignorenulls=True).over(later).alias(f"{m}_after") for m in measures))
    until = F.coalesce(F.date_sub("next_day", 1), F.col("reported_day"))
    filled = reports.withColumn("trip_date", F.explode(F.sequence("reported_day", until)))

    def value(measure: str):
        a, b = F.col(f"{measure}_before"), F.col(f"{measure}_after")
        part = F.date_diff("trip_date", a["day"]) / F.date_diff(b["day"], a["day"])
        return F.when(a["day"] == F.col("trip_date"), a["n"]).otherwise(a["n"] + (b["n"] - a["n"]) * part).alias(measure)

    return filled.select("region", "trip_date", (F.col("trip_date") == F.col("reported_day")).alias("reported"),
                         *(value(m) for m in measures))


def region_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gapless daily series of trips and vehicles per region, for charts and forecasts."""
    return daily_series(merged_reports(tables.trips(spark, data_dir)))


_MERGED = _CURRENT.replace("FROM trips", """FROM (SELECT * REPLACE (
  upper(regexp_replace(region, '^[\\s\\v\\x{85}\\pZ]+|[\\s\\v\\x{85}\\pZ]+$', '', 'g')) AS region) FROM trips)""")

REGION_CAPACITY_ALERTS_SQL = f"""
WITH l AS (SELECT region, trip_date, trips, vehicles, trips / vehicles AS load FROM ({_MERGED})
           WHERE trips IS NOT NULL AND vehicles > 0)
SELECT a.region, a.trip_date, a.trips, a.vehicles, a.load AS trips_per_vehicle, max(b.load) AS max_28d,
  CAST(count(*) AS INTEGER) AS days_28d
FROM l a JOIN l b ON a.region = b.region AND a.trip_date - b.trip_date BETWEEN 1 AND 28
GROUP BY ALL HAVING a.load > max(b.load)"""

REGION_DAILY_SERIES_SQL = f"""
WITH r AS ({_MERGED}),
d AS (SELECT region, CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS trip_date
      FROM r GROUP BY region),
t AS (SELECT region, trip_date, trips FROM r WHERE trips IS NOT NULL),
v AS (SELECT region, trip_date, vehicles FROM r WHERE vehicles IS NOT NULL)
SELECT d.region, d.trip_date, r.region IS NOT NULL AS reported,
  CASE WHEN t0.trip_date = d.trip_date THEN CAST(t0.trips AS DOUBLE) ELSE t0.trips + (CAST(t1.trips AS DOUBLE) - t0.trips)
    * (d.trip_date - t0.trip_date) / (t1.trip_date - t0.trip_date) END AS trips,
  CASE WHEN v0.trip_date = d.trip_date THEN CAST(v0.vehicles AS DOUBLE) ELSE v0.vehicles
    + (CAST(v1.vehicles AS DOUBLE) - v0.vehicles) * (d.trip_date - v0.trip_date) / (v1.trip_date - v0.trip_date) END AS vehicles
FROM d LEFT JOIN r ON r.region = d.region AND r.trip_date = d.trip_date
ASOF LEFT JOIN t t0 ON t0.region = d.region AND d.trip_date >= t0.trip_date
ASOF LEFT JOIN t t1 ON t1.region = d.region AND d.trip_date <= t1.trip_date
ASOF LEFT JOIN v v0 ON v0.region = d.region AND d.trip_date >= v0.trip_date
ASOF LEFT JOIN v v1 ON v1.region = d.region AND d.trip_date <= v1.trip_date"""
