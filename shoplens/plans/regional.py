"""Regional daily case feed: daily fact, failure records and regional marts.

The feed lands one envelope per fetch (``case_feed``).  The daily fact takes,
per requested day, the latest successful fetch, flattens its items, drops the
national total and the quarantine rows, types the numbers and collapses
identical rows.  Loading a day into the store twice, or days in any order,
replaces that day instead of doubling it.

Small dimension tables (region statistics, facility counts) are broadcast
after a row-count check; the dose pivot names its dose values up front, so it
needs no extra pass to discover them.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import WEEKDAYS, parse_day, weekday_name
from shoplens.functions.numeric import ceil_ratio, feed_decimal, feed_integer, key_id, per_capita
from shoplens.operators.dedupe import keep_first
from shoplens.operators.joins import bounded_broadcast
from shoplens.operators.keys import id_collisions
from shoplens.operators.projections import drop_incomplete
from shoplens.session import checkpointed, run_dir, stored
from shoplens.sources.feed import landed_feed
from shoplens.sources.tables import read_table

# Feed rows that are not regions: the national total and the quarantine station.
NON_REGIONS = ("합계", "검역")
DOSES = ("V1", "V2", "V3", "V4")
FACT_COLUMNS = ("region", "day", "deaths", "confirmed", "local_cases", "case_rate")


def successful(feed: DataFrame) -> DataFrame:
    return feed.where((F.col("result_code") == "00") & F.col("items").isNotNull())


def latest_fetches(feed: DataFrame) -> DataFrame:
    """The latest successful fetch of every requested day."""
    return keep_first(successful(feed), ["request_day"], [F.col("fetched_at").desc()])


def flatten_feed(feed: DataFrame) -> DataFrame:
    """One raw row per item of every successful fetch; repeats and totals kept."""
    return (successful(feed)
            .select("request_day", "fetched_at", F.inline("items"))
            .select("request_day", "fetched_at", "gubun", "death_cnt", "def_cnt",
                    "local_occ_cnt", "qur_rate", "std_day"))


def daily_cases_by_request(feed: DataFrame, exclude=NON_REGIONS) -> DataFrame:
    """Typed fact rows of each requested day's latest successful fetch, with ``request_day``.

    A fetch may carry items of another day than the one requested, so stores
    replace rows by ``request_day``: the unit a rerun or a late retry replaces.
    """
    items = latest_fetches(feed).select("request_day", F.inline("items"))
    regions = items.where(~F.coalesce(F.col("gubun").isin(list(exclude)), F.lit(False)))
    return (regions.select(
                F.col("gubun").alias("region"),
                parse_day("std_day").alias("day"),
                feed_integer("death_cnt").alias("deaths"),
                feed_integer("def_cnt").alias("confirmed"),
                feed_integer("local_occ_cnt").alias("local_cases"),
                feed_decimal("qur_rate").alias("case_rate"),
                "request_day")
            .distinct())


def daily_cases(feed: DataFrame, exclude=NON_REGIONS) -> DataFrame:
    """Typed daily fact: latest successful fetch per requested day, identical rows collapsed."""
    return daily_cases_by_request(feed, exclude).drop("request_day").distinct()


def ingest_failures(feed: DataFrame) -> DataFrame:
    """One record per failed fetch, with whether a later fetch of the day succeeded.

    The JSON record holds only status, day and result code: no request
    parameters, keys or tokens.
    """
    ok = (successful(feed).groupBy("request_day")
                          .agg(F.max("fetched_at").alias("_last_ok")))
    failed = feed.where((F.col("result_code") != "00") | F.col("result_code").isNull()
                        | F.col("items").isNull())
    rec = F.to_json(F.struct(F.lit("failed").alias("status"),
                             F.date_format("request_day", "yyyy-MM-dd").alias("day"),
                             F.col("result_code").alias("code")))
    return (failed.join(ok, "request_day", "left")
                  .select("request_day", "fetched_at", "result_code",
                          F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
                          rec.alias("record")))


def with_key_id(fact: DataFrame) -> DataFrame:
    return fact.withColumn("id", key_id("region", "day"))


def surrogate_keys(fact: DataFrame) -> DataFrame:
    """(region, day, id) per fact row; raises if two keys share an id."""
    keyed = with_key_id(fact).select("region", "day", "id")
    bad = id_collisions(keyed, ["region", "day"]).limit(1).collect()
    if bad:
        raise ValueError(f"id collision between different (region, day) keys: {bad[0]['id']}")
    return keyed


def density_mart(fact: DataFrame, regions: DataFrame, keep=()) -> DataFrame:
    """``ceil(population / area)`` beside the case rate; ``keep`` carries extra fact columns."""
    r = bounded_broadcast(regions.select("region", "population", "area"))
    return (fact.join(r, "region")
                .select("region", ceil_ratio("population", "area").alias("density"),
                        "case_rate", "day", key_id("region", "day").alias("id"), *keep))


def pivot_doses(doses: DataFrame, values=DOSES) -> DataFrame:
    """Long → wide by dose; repeated entries averaged; null when a dose is absent."""
    wide = doses.groupBy("region", "day").pivot("dose", list(values)).agg(F.avg("dose_count"))
    return wide.select("region", "day", *[F.col(v).alias(v.lower()) for v in values])


def vaccination_mart(fact: DataFrame, regions: DataFrame, doses: DataFrame, keep=()) -> DataFrame:
    """Third doses per 100,000 people beside the case rate."""
    r = bounded_broadcast(regions.select("region", "population"))
    wide = pivot_doses(doses).select("region", "day", "v3")
    return (fact.join(r, "region").join(wide, ["region", "day"])
                .select("region", "day", per_capita("v3", "population").alias("third_dose_rate"),
                        "case_rate", key_id("region", "day").alias("id"), *keep))


def facility_mart(fact: DataFrame, regions: DataFrame, facilities: DataFrame, keep=()) -> DataFrame:
    """Facilities per 100,000 people beside the case rate."""
    r = bounded_broadcast(regions.select("region", "population"))
    f = bounded_broadcast(facilities.select("region", "facility_count"))
    return (fact.join(r, "region").join(f, "region")
                .select("region", per_capita("facility_count", "population").alias("facility_rate"),
                        "case_rate", "day", key_id("region", "day").alias("id"), *keep))


def factor_correlations(marts: dict[str, DataFrame]) -> DataFrame:
    """Per factor and day, how a factor's value goes together with the case rate across regions.

    ``marts`` maps a factor's name to rows with ``day``, ``value`` and ``case_rate``; incomplete rows don't count.
    The Pearson correlation is undefined (null) where either side has fewer than two different values.
    """
    rows = reduce(DataFrame.unionByName, [
        mart.select(F.lit(name).alias("factor"), "day", F.col("value").cast("double"), "case_rate") for name, mart in marts.items()])
    varies = (F.min("value") < F.max("value")) & (F.min("case_rate") < F.max("case_rate"))
    # Not F.corr, which fails on constant values.  Rounding can carry a perfect correlation just past one.
    correlation = F.try_divide(F.covar_pop("value", "case_rate"), F.stddev_pop("value") * F.stddev_pop("case_rate"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return (drop_incomplete(rows, ["day", "value", "case_rate"]).groupBy("factor", "day")
            .agg(F.count("*").alias("n"), F.when(varies, within).alias("correlation")))


def unreported_cases(fact: DataFrame) -> DataFrame:
    """Days on which confirmed cases rose by more or less than the new cases reported since the last known day.

    Missing days and unreadable counts show up as positive differences, corrections and double reports as negative ones.
    """
    days = (fact.where(F.col("region").isNotNull() & F.col("day").isNotNull()).groupBy("region", "day")
                .agg(F.max("confirmed").alias("confirmed"), F.max("local_cases").alias("local_cases")))
    in_order = Window.partitionBy("region").orderBy("day")
    # The sum up to each day also covers days without a readable number of confirmed cases.
    upto = days.withColumn("upto", F.coalesce(F.sum("local_cases").over(in_order), F.lit(0))).where("confirmed is not null")
    rises = upto.select("region", "day", F.lag("day").over(in_order).alias("from_day"),
                        (F.col("confirmed") - F.lag("confirmed").over(in_order)).alias("rise"),
                        (F.col("upto") - F.lag("upto").over(in_order)).alias("reported"))
    return rises.withColumn("unreported", F.col("rise") - F.col("reported")).where("from_day is not null and unreported <> 0")


def weekday_totals(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(weekday_name("day").alias("weekday"))
                .agg(F.coalesce(F.sum("local_cases"), F.lit(0)).cast("long").alias("local_cases")))


def daily_totals(fact: DataFrame) -> DataFrame:
    """National new local cases per fact day (0 when every value is null)."""
    return (fact.where(F.col("day").isNotNull()).groupBy("day")
                .agg(F.coalesce(F.sum("local_cases"), F.lit(0)).cast("long").alias("total")))


def weekday_running_totals(fact: DataFrame, seed: dict[str, int] | None = None) -> DataFrame:
    """Per fact day, seven running totals of new local cases by true weekday.

    Runs a cumulative window over the per-day totals, which hold one row per
    day, so the single ordered partition stays as small as the calendar.
    """
    seed = seed or {}
    daily = daily_totals(fact).withColumn("_wd", weekday_name("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [(F.sum(F.when(F.col("_wd") == w, F.col("total")).otherwise(F.lit(0))).over(upto)
             + F.lit(int(seed.get(w.lower(), 0)))).cast("long").alias(w.lower()) for w in WEEKDAYS]
    return daily.select("day", *cols)


def latest_snapshot(fact: DataFrame, day_col: str = "day") -> DataFrame:
    """All rows of the greatest day."""
    last = fact.agg(F.max(day_col).alias("_last"))
    return (fact.join(F.broadcast(last), F.col(day_col) == F.col("_last"))
                .drop("_last"))


# ---------------------------------------------------------------------------
# The regional store.
#
# A fetch may carry items of another day than the one requested, so a load
# replaces rows by request.  The fact is partitioned by day, marts by month.  A
# load writes the partitions anew that its requests' earlier or new rows lie in,
# without the earlier ones, and leaves all others alone.  Every stored row
# carries the time of its load, and ``loads`` records the loads of each request;
# readers take only rows of a request's last load, so they also ignore a day
# that a later fetch emptied.  Mart rows carry the fact columns they come from,
# so readers collapse identical fact rows across requests exactly as the batch
# fact does.

STORED_FACT = ("region string, deaths bigint, confirmed bigint, local_cases bigint, case_rate double, "
               "loaded_at timestamp, day date, request_day date")
MART_COLUMNS = {
    "density": ("region", "density", "case_rate", "day", "id"),
    "vaccination": ("region", "day", "third_dose_rate", "case_rate", "id"),
    "facility": ("region", "facility_rate", "case_rate", "day", "id"),
}
CARRIED = ("deaths", "confirmed", "local_cases", "request_day", "loaded_at")


def loaded_fetches(spark: SparkSession, store: str) -> DataFrame:
    """Per requested day, the times of its newest fetch and of its last load (one row a day)."""
    path = os.path.join(store, "loads")
    schema = "request_day date, fetched_at timestamp, loaded_at timestamp"
    try:
        loads = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        loads = spark.createDataFrame([], schema)  # a new store
    return loads.groupBy("request_day").agg(F.max("fetched_at").alias("fetched_at"), F.max("loaded_at").alias("loaded_at"))


def _current(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Stored rows that come from their request's last load."""
    last = loaded_fetches(spark, store).select(F.col("request_day").alias("_request"), F.col("loaded_at").alias("_at"))
    return rows.join(F.broadcast(last), rows["request_day"].eqNullSafe(F.col("_request"))
                     & (rows["loaded_at"] == F.col("_at")), "left_semi")


def _stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The current rows of a table, all columns."""
    extra = "".join(f"{c} bigint, " for c in MART_COLUMNS.get(name, ()) if c not in FACT_COLUMNS)
    month = "" if name == "daily_cases" else ", month date"
    return _current(spark, store, spark.read.schema(extra + STORED_FACT + month).parquet(os.path.join(store, name)))


def read_fact(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily fact, identical rows of different requests collapsed."""
    return _stored(spark, store, "daily_cases").select(*FACT_COLUMNS).distinct()


def read_mart(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored mart: one row per distinct fact row."""
    # A fact row determines its mart row, so distinct over both is one row per distinct fact row.
    both = list(dict.fromkeys(FACT_COLUMNS + MART_COLUMNS[name]))
    return _stored(spark, store, name).select(*both).distinct().select(*MART_COLUMNS[name])


def one_of(column: Column, values: list) -> Column:
    """Is the value among these, null included?  A filter that picks partitions."""
    known = column.isin([v for v in values if v is not None])
    return known | column.isNull() if None in values else known


def write_partitions(rows: DataFrame, path: str, part: str) -> None:
    """Replace the partitions that ``rows`` has; all others stay.  A set number of tasks creates the many small files."""
    (rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, part)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))


def _replace(spark: SparkSession, store: str, name: str, rows: DataFrame, requests: DataFrame, new: bool) -> set:
    """Store ``rows`` in place of all earlier ones of their ``requests``; returns the days or months written."""
    part = "day" if name == "daily_cases" else "month"
    if part == "month":
        rows = rows.withColumn("month", F.trunc("day", "month"))
    touched = rows.select(part)
    if not new:
        earlier = _stored(spark, store, name)
        touched = touched.union(earlier.join(F.broadcast(requests), "request_day", "left_semi").select(part))
    # One short value a calendar day or month.
    touched = [row[0] for row in touched.distinct().collect()]
    if not new:
        others = earlier.where(one_of(F.col(part), touched)).join(F.broadcast(requests), "request_day", "left_anti")
        rows = rows.unionByName(others)
    # Kept rows are read before their partitions are replaced.
    write_partitions(checkpointed(rows), os.path.join(store, name), part)
    return set(touched)


def _mart(name: str, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    regions = dims["region_stats"]
    if name == "density":
        return density_mart(fact, regions, CARRIED)
    if name == "vaccination":
        return vaccination_mart(fact, regions, dims["dose_counts"], CARRIED)
    return facility_mart(fact, regions, dims["facility_counts"], CARRIED)


def store_weekday(fact: DataFrame, store: str) -> DataFrame:
    """Rewrite the running totals (one row per day: a late day changes all later ones)."""
    path = os.path.join(store, "weekday")
    weekday_running_totals(fact).write.mode("overwrite").parquet(path)
    return fact.sparkSession.read.parquet(path)


def load_fetches(spark: SparkSession, feed: DataFrame, store: str, dims: dict[str, DataFrame] | None = None,
                 tables=("daily_cases", *MART_COLUMNS)) -> set:
    """Load fetches at least as new as those in the store: the fact and, with ``dims``, the marts.

    A store that holds only some of the ``tables`` is always loaded with the same ones.  The
    fetches are recorded last, so a load that stops half-way is simply repeated.  Returns the days whose
    fact rows changed.
    """
    loaded = loaded_fetches(spark, store).select("request_day", F.col("fetched_at").alias("_seen"))
    latest = latest_fetches(feed)
    new = loaded.isEmpty()
    fresh = checkpointed(latest.join(F.broadcast(loaded), "request_day", "left")
                               .where(F.col("_seen").isNull() | (F.col("fetched_at") >= F.col("_seen")))
                               .select(*feed.columns))
    if fresh.isEmpty() and not new:
        return set()
    now = F.lit(datetime.now(timezone.utc)).alias("loaded_at")
    fact = checkpointed(daily_cases_by_request(fresh).select("*", now))
    requests = fresh.select("request_day")
    changed = set()
    for name in ("daily_cases",) if dims is None else tables:
        rows = fact if name == "daily_cases" else _mart(name, fact, dims)
        written = _replace(spark, store, name, rows, requests, new)
        changed = written if name == "daily_cases" else changed
    (fresh.select("request_day", "fetched_at", now).coalesce(1)
          .write.mode("append").parquet(os.path.join(store, "loads")))
    return changed


def load_daily_cases(spark: SparkSession, feed: DataFrame, store: str, days: list | None = None,
                     dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load the feed's requested days (or just ``days``) into the store; failures to JSON lines.

    With ``dims`` the three marts are stored for the same requests.
    """
    if days is not None:
        feed = feed.where(F.col("request_day").isin(days))
    load_fetches(spark, feed, store, dims)
    failures = ingest_failures(feed)
    (failures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("request_day").json(os.path.join(store, "feed_failures")))
    return read_fact(spark, store)


def load_landed_days(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Bring the store up to date with the landed payloads and return the whole fact.

    Only payloads landed since a day's last load are read into it.  A new payload replaces all that the
    day's earlier one gave, also when it has no items.
    """
    loaded = loaded_fetches(spark, store).select("request_day", F.col("fetched_at").alias("_seen"))
    landed = landed_feed(spark, landing).join(F.broadcast(loaded), "request_day", "left")
    load_fetches(spark, landed.where("_seen is null or fetched_at > _seen").drop("_seen"), store)
    return read_fact(spark, store)


def _dims(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in ("region_stats", "dose_counts", "facility_counts")}


def refresh_day(spark: SparkSession, data_dir: str, store: str, day) -> DataFrame:
    """Load one requested day's feed and replace that request in the store's four targets.

    Returns, per target, the rows it now holds for that day.
    """
    feed = read_table(spark, data_dir, "case_feed")
    when = F.lit(str(day)).cast("date")
    fact = load_daily_cases(spark, feed, store, days=[day], dims=_dims(spark, data_dir))
    weekday = store_weekday(fact, store)
    counts = [("daily_cases", fact.where(F.col("day") == when).count())]
    for name in ("density", "vaccination", "facility"):
        counts.append((name, read_mart(spark, store, name).where(F.col("day") == when).count()))
    counts.append(("weekday", weekday.where(F.col("day") == when).count()))
    return spark.createDataFrame(counts, "name string, row_count bigint")


def latest_success_day(feed: DataFrame):
    return successful(feed).agg(F.max("request_day")).first()[0]


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_cases(read_table(spark, data_dir, "case_feed"))


def daily_case_load_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    store = store or run_dir(spark, "regional")
    return load_daily_cases(spark, read_table(spark, data_dir, "case_feed"), store)


def flatten_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_feed(read_table(spark, data_dir, "case_feed"))


def feed_ingest_failures_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    store = store or run_dir(spark, "feed-failures")
    failures = ingest_failures(read_table(spark, data_dir, "case_feed"))
    failures.select("record").write.mode("overwrite").text(os.path.join(store, "records"))
    return failures


def add_surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surrogate_keys(_fact(spark, data_dir))


def _mart_job(spark: SparkSession, data_dir: str, name: str, store: str | None) -> DataFrame:
    """Load the feed into a store of one mart, replacing the days it brings; the stored mart."""
    store = store or run_dir(spark, name)
    load_fetches(spark, read_table(spark, data_dir, "case_feed"), store, _dims(spark, data_dir), (name,))
    return read_mart(spark, store, name)


def density_mart_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return _mart_job(spark, data_dir, "density", store)


def pivot_doses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_doses(read_table(spark, data_dir, "dose_counts"))


def vaccination_mart_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return _mart_job(spark, data_dir, "vaccination", store)


def facility_mart_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return _mart_job(spark, data_dir, "facility", store)


def case_factor_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = stored(_fact(spark, data_dir), "daily-cases"), _dims(spark, data_dir)
    regions = dims["region_stats"]
    return factor_correlations({
        "density": density_mart(fact, regions).withColumnRenamed("density", "value"),
        "vaccination": vaccination_mart(fact, regions, dims["dose_counts"]).withColumnRenamed("third_dose_rate", "value"),
        "facility": facility_mart(fact, regions, dims["facility_counts"]).withColumnRenamed("facility_rate", "value")})


def unreported_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unreported_cases(_fact(spark, data_dir))


def weekday_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_totals(_fact(spark, data_dir))


def weekday_running_totals_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return store_weekday(_fact(spark, data_dir), store or run_dir(spark, "weekday"))


def latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshot(_fact(spark, data_dir))


def daily_regional_refresh_job(spark: SparkSession, data_dir: str, day=None,
                               store: str | None = None) -> DataFrame:
    """Bring a store up to date with every fetched day, then refresh ``day`` (default: latest)."""
    feed = read_table(spark, data_dir, "case_feed")
    if store is None:
        store = run_dir(spark, "regional")
        load_daily_cases(spark, feed, store, dims=_dims(spark, data_dir))
    day = day if day is not None else latest_success_day(feed)
    return refresh_day(spark, data_dir, store, day)
