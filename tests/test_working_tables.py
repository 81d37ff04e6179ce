"""Tables that a job stores for its own later steps."""

from shoplens.plans import corpus
from shoplens.session import stored
from shoplens.sources.tables import SCHEMAS


def dense(df) -> bool:
    files = df.inputFiles()
    return bool(files) and all(f.endswith(".zstd.parquet") for f in files)


def test_stored_tables_are_dense(spark):
    rows = spark.createDataFrame([(1, "좋아요 정말"), (2, None)], "text_no long, content string")
    table = stored(rows, "texts")
    assert dense(table) and sorted(table.collect()) == sorted(rows.collect())


def test_the_prepared_corpus_is_dense(spark, scratch):
    # Made-up reviews of words that are frequent enough for the vocabulary.
    reviews = [(i, 1, i % 5 + 1, f"좋아요 정말 {i}") for i in range(40)]
    spark.createDataFrame(reviews, "product_id long, position int, rating int, content string").write.parquet(f"{scratch}/reviews.parquet")
    spark.createDataFrame([("a", 1, "그리고")], SCHEMAS["stopword_lists"]).write.parquet(f"{scratch}/stopword_lists.parquet")
    prepared = corpus.corpus_prep(spark, scratch)
    assert dense(prepared) and prepared.count() == 40


def test_the_vocabulary_needs_one_stored_table_of_texts(spark, data_root, monkeypatch):
    names = []
    monkeypatch.setattr(corpus, "stored", lambda df, name: names.append(name) or stored(df, name))
    texts, _ = corpus._texts(spark, f"{data_root}/sf0.001")
    assert len(names) == 1 and {"text_no", "content", "label", "split", "tokens"} == set(texts.columns)
    same = texts.select("content", corpus.tokenize(texts.content).alias("tokens"))
    assert texts.select("content", "tokens").exceptAll(same).count() == 0
