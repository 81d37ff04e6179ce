"""Small hand-worked cases with rows built here (all made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.numeric import softmax_percent
from shoplens.plans import corpus, recommend, regional, sampling, warehouse
from shoplens.sources.tables import SCHEMAS

P_COLS = SCHEMAS["products"].fieldNames()
R_COLS = SCHEMAS["reviews"].fieldNames()
T0 = dt.datetime(2023, 1, 9)


def product(pid, name, c1, c2, url=None, count="(100)", rating=4.5, page=1, pos=1):
    return (pid, name, url or f"https://shop.example/vp/products/{pid}", c1, c2, f"https://c/{c2}", count,
            rating, page, pos, T0)


def review(pid, user, rating, c1, c2, pos=1, title="t", content="좋아요 정말", url=None):
    return (pid, url or f"https://shop.example/vp/products/{pid}", pos, "n", user, rating, title, content, None,
            dt.date(2022, 1, 1), False, "p", c1, c2, T0)


def test_recommend_categories_worked_case(spark):
    products = spark.createDataFrame([product(1, "apple", "food", "fruit"), product(2, "chips", "food", "snack"),
                                      product(3, "soap", "home", "bath")], SCHEMAS["products"])
    rows = [review(1, "u1", 5, "food", "fruit", 1), review(1, "u1", 5, "food", "fruit", 2),
            review(1, "u1", 2, "food", "fruit", 3), review(2, "u1", 5, "food", "snack"),
            review(3, "u1", 3, "home", "bath", 1), review(3, "u1", 3, "home", "bath", 2),
            review(9, "u1", 5, "toy", "kite"),
            review(2, "u2", 5, "food", "snack"), review(1, "u2", 1, "food", "fruit", 4),
            review(1, "u2", 1, "food", "fruit", 5), review(1, "u2", 1, "food", "fruit", 6)]
    got = recommend.recommend_categories(spark.createDataFrame(rows, SCHEMAS["reviews"]), products).collect()
    table = sorted((r.user_id, r.rank, r.category2, r.review_count, r.avg_rating, r.score) for r in got)
    assert table == [("u1", 1, "fruit", 3, 4.0, 28.0), ("u1", 2, "snack", 1, 5.0, 25.0),
                     ("u1", 3, "bath", 2, 3.0, 18.0), ("u2", 1, "snack", 1, 5.0, 20.0),
                     ("u2", 2, "fruit", 3, 1.0, 6.0)]


def test_catalog_match_ignores_spaces_on_both_sides(spark):
    products = spark.createDataFrame([product(1, "apple", "food", "fresh fruit")], SCHEMAS["products"])
    reviews = spark.createDataFrame([review(1, "u1", 5, "food", "freshfruit"),
                                     review(1, "u1", 5, "food", "fresh fruit"),
                                     review(1, "u1", 5, "food", None)], SCHEMAS["reviews"])
    catalog = recommend.dedupe_variants(products)
    assert recommend.in_catalog(reviews, catalog).count() == 2
    assert recommend.in_catalog(reviews, catalog, strip_review_side=False).count() == 1


def _sample_reviews(spark, pid, counts):
    rows = []
    for star, n in zip((5, 4, 3, 2, 1), counts):
        rows += [review(pid, f"u{pid}_{star}_{i}", star, "c", "d", pos=i + 1, content=f"본문 {star} {i}")
                 for i in range(n)]
    return rows


@pytest.mark.parametrize("counts,expected", [
    ((290, 51, 15, 4, 10), {"good": 25, "soso": 25, "bad": 24}),
    ((100, 16, 10, 10, 10), {"good": 20, "soso": 16, "bad": 15}),
    ((200, 100, 30, 30, 30), {"good": 45, "soso": 45, "bad": 45}),
    ((20, 50, 10, 10, 10), {"good": 20, "soso": 20, "bad": 30}),
    ((100, 14, 10, 10, 10), {}),
])
def test_balanced_sample_worked_cases(spark, counts, expected):
    df = spark.createDataFrame(_sample_reviews(spark, 1, counts), SCHEMAS["reviews"])
    got = {r["rating_class"]: r["count"] for r in sampling.balanced_sample(df).groupBy("rating_class").count().collect()}
    assert got == expected


def test_blank_anchor_rows_do_not_count(spark):
    rows = _sample_reviews(spark, 1, (20, 50, 10, 10, 10))
    # Blank the first 16 five-star reviews: only 4 anchor rows stay, so the product is dropped.
    rows = [r[:6] + ((None, "  ") if r[5] == 5 and r[2] <= 16 else r[6:8]) + r[8:] for r in rows]
    df = spark.createDataFrame(rows, SCHEMAS["reviews"])
    assert sampling.balanced_sample(df).count() == 0


def test_nested_sample_flattens_back(spark):
    df = spark.createDataFrame(_sample_reviews(spark, 1, (20, 50, 10, 10, 10)) +
                               _sample_reviews(spark, 2, (100, 16, 10, 10, 10)), SCHEMAS["reviews"])
    sample = sampling.balanced_sample(df)
    back = sampling.flatten_reviews(sampling.nest_reviews(sample))
    assert sorted(back.collect()) == sorted(sample.collect())


def test_warehouse_worked_case(spark, scratch):
    p = spark.createDataFrame([product(1, "a", "food", "x", url="a"), product(2, "b", "food", "x", url="b"),
                               product(3, "b2", "food", "x", url="b"), product(4, "c", "toy", "y", url="c"),
                               product(5, "d", None, "z", url="d")], SCHEMAS["products"])
    r = spark.createDataFrame([review(1, "u", 5, "food", "x", url="a"), review(2, "u", 4, "food", "x", url="b"),
                               review(3, "u", 3, "food", "x", url="z"), review(4, "u", 2, "toy", "y", url="c")],
                              SCHEMAS["reviews"])
    # Review ids come from file positions, so the reviews are stored first.
    r.write.parquet(f"{scratch}/reviews")
    r = spark.read.parquet(f"{scratch}/reviews")
    dim = warehouse.product_dim(p)
    assert sorted(x.product_id for x in dim.collect()) == [1, 2, 3]
    fact = warehouse.review_fact(r, dim)
    assert sorted((x.product_id or 0) for x in fact.collect()) == [0, 1, 2, 3]
    assert fact.select("review_id").distinct().count() == 3
    assert fact.where(F.col("review_id").isNull()).count() == 0
    assert warehouse.review_text_mart(fact).count() == 3
    assert warehouse.member_mart(fact).where(F.col("product_url").isNull()).count() == 1


def test_vocabulary_encoding_and_padding(spark):
    rows = [(1, "a", "train", ["bb", "aa", "aa"]), (2, "b", "train", ["bb", "cc", "aa", "bb"]), (3, "c", "train", ["dd"])]
    texts = spark.createDataFrame(rows, "text_no bigint, content string, split string, tokens array<string>")
    vocab = corpus.build_vocabulary(texts)
    assert sorted((r.word, r.word_id) for r in vocab.collect()) == [("aa", 2), ("bb", 1)]
    stats = corpus.rare_word_stats(texts).first()
    assert (stats.n_words, stats.n_rare, stats.rare_word_pct, stats.rare_occurrence_pct, stats.vocab_size) == \
           (4, 2, 50.0, 25.0, 3)
    enc = {r.content: r.ids for r in corpus.map_tokens(texts, vocab).collect()}
    assert enc == {"a": [1, 2, 2], "b": [1, 2, 1], "c": []}
    padded = spark.createDataFrame([([1, 2, 2],)], "ids array<int>")
    assert padded.select(corpus.pad("ids", 4).alias("s")).first().s == [0, 1, 2, 2]
    assert padded.select(corpus.pad("ids", 2).alias("s")).first().s == [2, 2]
    ids = padded.sparkSession.createDataFrame([("a", [5, 7]), ("b", [1, 2, 3, 4, 5]), ("c", [])], "content string, ids array<int>")
    both = [{r.content: r.seq for r in corpus.pad_sequences(ids, 4, side).collect()} for side in ("post", "pre")]
    assert both == [{"a": [5, 7, 0, 0], "b": [2, 3, 4, 5], "c": [0] * 4}, {"a": [0, 0, 5, 7], "b": [2, 3, 4, 5], "c": [0] * 4}]


def test_word_places_are_found_without_sorting_tokens(spark):
    # Text numbers as high as the last rows of a table with very many tasks have.
    top = 2**63 - 1
    rows = [(top, "train", ["가", "나", "다"]), (top - 1, "test", ["라"]), (top - 1, "train", ["다", None, "가"]), (0, "train", [])]
    texts = spark.createDataFrame(rows, "text_no bigint, split string, tokens array<string>")
    found = corpus.token_frequencies(texts)
    assert [(r.word, r.freq) for r in found.orderBy("first").collect()] == [("다", 2), (None, 1), ("가", 2), ("나", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_keep_hangul_and_softmax(spark):
    df = spark.createDataFrame([("좋아요!! A1 ㅋㅋ", [1.0, 2.0, 3.0])], "t string, x array<double>")
    from shoplens.functions.text import keep_letters
    r = df.select(keep_letters("t").alias("k"), softmax_percent("x").alias("p")).first()
    assert r.k == "좋아요  ㅋㅋ"
    assert r.p == [9.003, 24.473, 66.524]


def test_regional_worked_case(spark):
    fact = spark.createDataFrame([("r1", dt.date(2024, 1, 7), 0, 0, 10, 1.5),
                                  ("r1", dt.date(2024, 1, 8), 0, 0, 5, 1.5),
                                  ("r1", dt.date(2024, 1, 14), 0, 0, 7, 1.5)],
                                 "region string, day date, deaths bigint, confirmed bigint, local_cases bigint, "
                                 "case_rate double")
    regions = spark.createDataFrame([("r1", 300000, 7.0)], SCHEMAS["region_stats"])
    fac = spark.createDataFrame([("r1", 10)], SCHEMAS["facility_counts"])
    doses = spark.createDataFrame([("r1", dt.date(2024, 1, 7), "V3", 1000), ("r1", dt.date(2024, 1, 7), "V3", 3000)],
                                  SCHEMAS["dose_counts"])
    assert {r.density for r in regional.density_mart(fact, regions).collect()} == {42858}
    assert {r.facility_rate for r in regional.facility_mart(fact, regions, fac).collect()} == {4}
    assert [r.third_dose_rate for r in regional.vaccination_mart(fact, regions, doses).collect()] == [667]
    last = regional.weekday_running_totals(fact).orderBy("day").collect()[-1]
    assert (last.sun, last.mon, last.tue) == (17, 5, 0)


def test_rows_are_numbered_in_order_across_tasks(spark):
    from shoplens.operators.keys import number_in_order
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    assert number_in_order(df, [F.col("v").desc()], "n").where(F.col("n") != 5000 - F.col("v")).count() == 0
    assert number_in_order(df.where("v < 0"), ["v"], "n").count() == 0


def test_long_stopword_lists_leave_each_text_its_own_tokens(spark):
    word = lambda i: chr(0xAC00 + i % 10_000) + chr(0xAC00 + i // 10_000)
    stop = spark.range(25_000).select(F.udf(word)("id").alias("word"), F.lit("l").alias("list_name"), F.lit(1).alias("line_no"))
    # Every second word of a text is on the list.
    text = lambda i: " ".join(word(w) for w in (i, 30_000 + i, i + 1, 40_000 + i, 30_000 + i))
    reviews = spark.createDataFrame([(i % 7, i % 5 + 1, i, text(i)) for i in range(400)],
                                    "product_id long, rating int, position int, content string").repartition(6)
    got = {r.content: r.tokens for r in corpus.prepared_texts(reviews, stop).collect()}
    assert got == {text(i): [word(30_000 + i), word(40_000 + i), word(30_000 + i)] for i in range(400)}


def test_tokens_are_kept_apart_from_their_texts(spark):
    texts = ["가나 다라 가나", "다라 x 마바 가나", "abc", "마바"]
    reviews = spark.createDataFrame([(1, 5, i, t) for i, t in enumerate(texts)] + [(2, 1, 0, texts[0])],
                                    "product_id long, rating int, position int, content string")
    stop = spark.createDataFrame([("마바", "l", 1)], "word string, list_name string, line_no int")
    numbered = corpus.number_texts(reviews)
    tokens = corpus.text_tokens(numbered, stop)
    assert "content" not in tokens.columns
    vocab = spark.createDataFrame([("가나", 1), ("다라", 70_000)], "word string, word_id int")
    got = {r.content: r.ids for r in corpus.encode_tokens(tokens, vocab, numbered).collect()}
    assert got == dict(zip(texts, [[1, 70_000, 1], [70_000, 1], [], []]))


def test_stopwords_leave_the_vocabulary_after_counting(spark):
    rows = [(1, "a", "train", ["불용", "나무", "x", "가방"]), (2, "b", "train", ["불용", "가방", "불용", "나무", "x"]), (3, "c", "test", ["불용"])]
    texts = spark.createDataFrame(rows, "text_no bigint, content string, split string, tokens array<string>")
    stop = spark.createDataFrame([("불용",)], "word string")
    vocab = corpus.build_vocabulary(texts, 2, stopwords=stop)
    assert sorted((r.word_id, r.word, r.freq) for r in vocab.collect()) == [(1, "나무", 2), (2, "가방", 2)]
    assert {r.content: r.ids for r in corpus.encode_tokens(texts, vocab).collect()} == {"a": [1, 2], "b": [2, 1], "c": []}
    assert corpus.rare_word_stats(texts, stopwords=stop).first().n_words == 2


def test_letters_and_blanks_beyond_the_basic_plane(spark):
    from shoplens.functions.text import is_blank, keep_letters
    texts = ["가\u00a0나😀\n다\u3000!", "\u2003\n\t ", "", None, "😀"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string").orderBy("n")
    got = df.select(keep_letters("t").alias("k"), keep_letters("t", "a-z😀").alias("e"), is_blank("t").alias("b")).collect()
    assert [r.k for r in got] == ["가\u00a0나\n다\u3000", "\u2003\n\t ", "", None, ""]
    assert got[4].e == "😀" and [r.b for r in got] == [False, True, True, True, False]


def test_overlapping_subcategories_are_not_read_to_their_ends(spark, monkeypatch):
    # Twin subcategories with the same 600 products, one more with half of them, and 40 customers who like all three.
    listed = [(p, c, "x", 1.0 + p % 9 / 2, 10 + p % 83) for p in range(600) for c in ("a", "b", "c") if c != "c" or p % 2]
    mart = spark.createDataFrame(listed, "product_id long, category1 string, category2 string, product_rating double, review_count int")
    cats = spark.createDataFrame([(f"u{u}", c, "x", i + 1) for u in range(40) for i, c in enumerate("abc")],
                                 "user_id string, category1 string, category2 string, rank int")
    seen = spark.createDataFrame([(f"u{u}", p) for u in range(40) for p in range(u, 600, 40)], "user_id string, product_id long")
    read, original = [], recommend._read_heads
    monkeypatch.setattr(recommend, "_read_heads", lambda heads, ranked: (
        read.append(heads.selectExpr("sum(last - first + 1)").first()[0]), original(heads, ranked))[1])
    got = recommend.recommend_products(seen, None, mart, 10, cats).collect()

    means = {c: sum(r[3] for r in listed if r[1] == c) / sum(r[1] == c for r in listed) for c in "abc"}
    scores = sorted(((-(n * r + r * means["a"]), p) for p, c, _, r, n in listed if c == "a"))
    for u in range(40):
        want = [p for _, p in scores if p % 40 != u][:10]
        mine = sorted((r.rank, r.product_id, r.category1) for r in got if r.user_id == f"u{u}")
        assert [p for _, p, _ in mine] == want and {c for _, _, c in mine} == {"a"}
    # Ten products and the fifteen reviewed ones for each list, a few lists twice as many.
    assert sum(read) <= 40 * 3 * 25 * 3
