"""Jobs without a SQL statement: exact round trips, restarts, reloads and held-out accuracy."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens.operators.keys import add_row_id, assert_unique_ids, check_keys
from shoplens.plans import regional
from shoplens.sources.tables import SCHEMAS, read_table
from shoplens.streaming import feed

# Made-up texts holding every separator and quoting character the exports must survive.
AWKWARD = [(1, 'a,b "q"\nnext @ + 😀', ""), (2, None, "x"), (3, "", None), (4, " lead\r\ntrail ", "@+,")]


def test_row_ids_stable_across_splits(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "reviews.parquet")
    one = add_row_id(spark.read.schema(SCHEMAS["reviews"]).parquet(path), "rid").select("rid", "position", "product_id")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        two = add_row_id(spark.read.schema(SCHEMAS["reviews"]).parquet(path), "rid").select("rid", "position",
                                                                                               "product_id")
        assert one.exceptAll(two).count() == 0 and one.select("rid").distinct().count() == one.count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_surrogate_collisions_raise(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1)], "k string, id bigint")
    try:
        assert_unique_ids(df, ["k"], "id")
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_check_keys(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,)], "product_id bigint")
    child = spark.createDataFrame([(2,), (3,), (3,)], "product_id bigint")
    got = sorted(tuple(r) for r in check_keys(parent, child, "product_id").collect())
    assert got == [("duplicate_key", 1, 2), ("missing_parent", 3, 2)]


def _page(pid, url, html, status=200):
    return (pid, url, status, dt.datetime(2023, 1, 9), html)


def test_feed_stream_restart_equals_batch(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    fetches = read_table(spark, data_dir, "case_feed").withColumn("_d", F.to_date("fetched_at"))
    cut = fetches.agg(F.percentile_approx(F.unix_timestamp("fetched_at"), 0.5)).first()[0]
    first = fetches.where(F.unix_timestamp("fetched_at") <= cut)
    rest = fetches.where(F.unix_timestamp("fetched_at") > cut)
    source, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    first.write.partitionBy("_d").parquet(f"{source}/part1")
    feed.run_feed_stream(spark, source, store, ckpt, weekday=True, max_files=200)
    rest.write.partitionBy("_d").parquet(f"{source}/part2")
    feed.run_feed_stream(spark, source, store, ckpt, weekday=True, max_files=200)
    batch = regional.daily_cases(read_table(spark, data_dir, "case_feed"))
    streamed = feed.stored_fact(spark, store)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    totals = feed.stored_weekday_totals(spark, store)
    assert sorted(totals.collect()) == sorted(regional.weekday_totals(batch).collect())


def test_feed_stream_retry_carrying_another_day(spark, scratch):
    # Made-up fetches: the late retry for 01-02 returns items of 01-05, and each fetch lands in its own batch.
    def item(region, day, cases):
        return (region, "0", "10", str(cases), "1.0", day)

    fetches = [
        (dt.date(2024, 1, 2), dt.datetime(2025, 1, 2, 9), "00", [item("r1", "2024-01-02", 5)]),
        (dt.date(2024, 1, 5), dt.datetime(2025, 1, 5, 9), "00", [item("r1", "2024-01-05", 7)]),
        (dt.date(2024, 1, 2), dt.datetime(2025, 1, 6, 9), "00", [item("r1", "2024-01-05", 9)]),
        (dt.date(2024, 1, 3), dt.datetime(2025, 1, 7, 9), "99", None),
    ]
    df = spark.createDataFrame(fetches, SCHEMAS["case_feed"])
    source, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    for i, row in enumerate(fetches):
        spark.createDataFrame([row], SCHEMAS["case_feed"]).coalesce(1).write.parquet(f"{source}/f{i}")
        feed.run_feed_stream(spark, source, store, ckpt, weekday=True, max_files=1)
    batch = regional.daily_cases(df)
    streamed = feed.stored_fact(spark, store)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert sorted(r.local_cases for r in batch.collect()) == [7, 9]


def test_refresh_days_in_any_order_is_idempotent(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    days = ["2022-03-03", "2022-03-01", "2022-03-02", "2022-03-01"]
    for day in days:
        regional.refresh_day(spark, data_dir, scratch, day)
    feed_rows = read_table(spark, data_dir, "case_feed").where(F.col("request_day").isin(sorted(set(days))))
    want = regional.daily_cases(feed_rows)
    got = regional.read_fact(spark, scratch)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    regions = read_table(spark, data_dir, "region_stats")
    dens = regional.read_mart(spark, scratch, "density").collect()
    want_dens = regional.density_mart(want, regions).select(*dens[0].__fields__).collect()
    assert sorted(dens) == sorted(want_dens)
    weekday = spark.read.parquet(os.path.join(scratch, "weekday")).select("day", "mon", "tue", "wed", "thu", "fri",
                                                                          "sat", "sun")
    assert sorted(weekday.collect()) == sorted(regional.weekday_running_totals(want).collect())


def test_later_empty_fetch_removes_a_day(spark, scratch):
    def fetch(hour, items):
        return (dt.date(2022, 1, 3), dt.datetime(2022, 1, 4, hour), "00", items)

    full = [fetch(1, [("서울", "1", "2", "3", "4.5", "2022-01-03")])]
    for store, load in (("batch", regional.load_daily_cases), ("stream", feed.apply_feed_batch)):
        def apply(rows):
            df = spark.createDataFrame(rows, SCHEMAS["case_feed"])
            load(spark, df, f"{scratch}/{store}")
            return regional.read_fact(spark, f"{scratch}/{store}").count()

        assert apply(full) == 1
        assert apply([fetch(2, [])]) == 0
        assert apply(full) == 0  # an older fetch arriving late changes nothing
        assert os.path.isdir(f"{scratch}/{store}/daily_cases/day=2022-01-03")


def test_streamed_marts_equal_batch_marts(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    feed_rows = read_table(spark, data_dir, "case_feed")
    dims = {t: read_table(spark, data_dir, t) for t in ("region_stats", "dose_counts", "facility_counts")}
    feed_rows.repartition(3).write.parquet(f"{scratch}/in")
    feed.run_feed_stream(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt", dims, max_files=10)
    fact = regional.daily_cases(feed_rows)
    want = [regional.density_mart(fact, dims["region_stats"]).selectExpr("region", "day", "density v"),
            regional.vaccination_mart(fact, dims["region_stats"], dims["dose_counts"]).selectExpr("region", "day", "third_dose_rate v"),
            regional.facility_mart(fact, dims["region_stats"], dims["facility_counts"]).selectExpr("region", "day", "facility_rate v")]
    got = feed.stored_marts(spark, f"{scratch}/store").selectExpr("region", "day", "value v")
    expected = want[0].unionByName(want[1]).unionByName(want[2])
    assert expected.count() > 0 and expected.exceptAll(got).isEmpty() and got.exceptAll(expected).isEmpty()
