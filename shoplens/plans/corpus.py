"""Review text preparation for rating models.

Order of steps: build the corpus (rated reviews with real text), split the
distinct texts by a hash of the text (so one text never lands in two splits),
keep Hangul letters and white space, tokenize on white space, drop stopwords
and one-character tokens, fit the vocabulary on the training and validation
texts, encode, drop empty training sequences, and pad.

Everything runs as DataFrame operations.  Texts are numbered and stored once;
token rows carry that number, never the text, to their joins with stopwords
and vocabulary.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.ratings import rating_label
from shoplens.functions.text import HANGUL_LETTERS, col_, is_blank, keep_letters, split_ws, strip_ws
from shoplens.operators.joins import bounded_broadcast
from shoplens.operators.keys import number_in_order
from shoplens.session import COMPRESSION, run_dir, stored
from shoplens.sources.tables import read_table

SPLITS = ("train", "validation", "test")
CORPUS_ORDER = ("product_id", "rating", "position")  # then by content


def rating_corpus(reviews: DataFrame) -> DataFrame:
    """Rated reviews whose content holds more than white space, with labels."""
    return (reviews.where(F.col("rating").isNotNull() & ~is_blank("content"))
                   .select("product_id", "rating", "position", "content",
                           rating_label("rating").alias("label")))


def split_bucket(content, seed: int = 42) -> Column:
    """First 8 hex digits of MD5(seed:content) as an unsigned integer, modulo 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_(content)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_name(bucket) -> Column:
    b = col_(bucket)
    return F.when(b < 64, F.lit("train")).when(b < 80, F.lit("validation")).otherwise(F.lit("test"))


def split_dataset(corpus: DataFrame, seed: int = 42) -> DataFrame:
    """One row per distinct corpus text with its split."""
    texts = corpus.select("content").distinct()
    return texts.select("content", split_name(split_bucket("content", seed)).alias("split"))


def first_rows(corpus: DataFrame) -> DataFrame:
    """Per distinct text: its first corpus row's place (all but the text itself) and label."""
    key = F.struct(*[F.col(c) for c in CORPUS_ORDER])
    first = corpus.groupBy("content").agg(F.min(F.struct(key.alias("k"), F.col("label").alias("l"))).alias("_f"))
    return first.select("content", F.col("_f.k").alias("text_key"), F.col("_f.l").alias("label"))


def keep_alphabet(reviews: DataFrame, letters: str = HANGUL_LETTERS) -> DataFrame:
    """Review texts without anything but white space and ``letters`` (such as ``a-z``)."""
    return (reviews.where(F.col("content").isNotNull())
                   .select("product_id", "position", "content", keep_letters("content", letters).alias("kept_text")))


def strip_suffixes(tokens: Column, suffixes) -> Column:
    """Each token longer than a listed suffix and ending with it loses the longest one."""
    if not suffixes:
        return tokens
    alts = "|".join(f"\\Q{s}\\E" for s in sorted(set(suffixes), key=len, reverse=True))
    pattern = f"^(.+?)(?:{alts})$"
    return F.transform(tokens, lambda t: F.regexp_replace(t, F.lit(pattern), F.lit("$1")))


def tokenize(text: Column, suffixes=()) -> Column:
    return strip_suffixes(split_ws(keep_letters(text)), suffixes)


def tokenize_corpus(reviews: DataFrame, suffixes=()) -> DataFrame:
    """One row per distinct non-null content with its token array."""
    texts = reviews.where(F.col("content").isNotNull()).select("content").distinct()
    return texts.select("content", tokenize(F.col("content"), suffixes).alias("tokens"))


def stopword_table(lists: DataFrame) -> DataFrame:
    """Distinct trimmed stopwords and the number of lists holding each."""
    words = lists.select("list_name", strip_ws("word").alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count_distinct("list_name").alias("n_lists"))


def remove_stopwords(df: DataFrame, stopwords: DataFrame, min_len: int = 2, tokens_col: str = "tokens") -> DataFrame:
    """Drop stopwords and tokens shorter than ``min_len`` characters; order and repeats kept.

    ``tokens_col`` holds arrays of tokens, or one word a row; then the word's whole row goes.
    Lists of any length are joined to the tokens.  Arrays without a stored ``text_no`` are stored with one first.
    """
    if dict(df.dtypes)[tokens_col] == "string":
        words = bounded_broadcast(stopwords.select(F.col("word").alias(tokens_col)))
        return df.where(F.char_length(tokens_col) >= min_len).join(words, tokens_col, "left_anti")
    numbered = "text_no" in df.columns
    if not numbered:
        df = stored(df.withColumn("text_no", F.monotonically_increasing_id()), "tokens")
    # The outer form keeps Spark from working out the tokens twice to skip empty arrays; their null words go here too.
    occ = df.select("text_no", F.posexplode_outer(tokens_col).alias("_pos", "_word"))
    kept = remove_stopwords(occ, stopwords, min_len, "_word")
    in_order = F.sort_array(F.collect_list(F.struct("_pos", "_word")))
    tokens = kept.groupBy("text_no").agg(in_order["_word"].alias(tokens_col))
    out = (df.drop(tokens_col).join(tokens, "text_no", "left")
             .withColumn(tokens_col, F.coalesce(tokens_col, F.array().cast("array<string>"))))
    return out if numbered else out.drop("text_no")


def number_texts(reviews: DataFrame, seed: int = 42, with_tokens: bool = False) -> DataFrame:
    """Distinct corpus texts, stored: number, text, label of the first corpus row, split.

    ``text_no`` rises in corpus order, so token rows carry this number in place of the text.  Texts are
    stored as soon as they are numbered: computed again, they could get other numbers.
    ``with_tokens`` stores all their tokens beside them, so that the texts are not read again for these.
    """
    texts = (first_rows(rating_corpus(reviews)).orderBy("text_key", "content")
             .select(F.monotonically_increasing_id().alias("text_no"), "content", "label",
                     split_name(split_bucket("content", seed)).alias("split"),
                     *([tokenize(F.col("content")).alias("tokens")] if with_tokens else [])))
    return stored(texts, "numbered-texts")


def text_tokens(numbered: DataFrame, stopword_lists: DataFrame) -> DataFrame:
    """Tokens of numbered texts without stopwords, stored beside number, label and split; the texts stay behind."""
    tokens = numbered.select("text_no", "label", "split", tokenize(F.col("content")).alias("tokens"))
    return stored(remove_stopwords(tokens, stopword_table(stopword_lists)), "tokens")


def prepared_texts(reviews: DataFrame, stopword_lists: DataFrame, seed: int = 42) -> DataFrame:
    """Distinct corpus texts: number, text, label of the first corpus row, split, tokens without stopwords."""
    numbered = number_texts(reviews, seed)
    return numbered.join(text_tokens(numbered, stopword_lists).select("text_no", "tokens"), "text_no")


def token_frequencies(texts: DataFrame, stopwords: DataFrame | None = None) -> DataFrame:
    """Per word of the train and validation texts: its count and first place (a number that rises by text, then position).

    ``stopwords`` and one-character words are dropped once they are counted, when each is a single row.
    """
    fit = texts.where(F.col("split").isin("train", "validation"))
    occ = fit.select("text_no", F.posexplode("tokens").alias("pos", "word"))
    # As one number the place is counted in a hash table of words; a struct would have every token sorted first.
    place = F.col("text_no").cast("decimal(19)") * F.lit(1 << 31) + F.col("pos")
    freq = occ.groupBy("word").agg(F.count("*").alias("freq"), F.min(place).alias("first"))
    return freq if stopwords is None else remove_stopwords(freq, stopwords, tokens_col="word")


def build_vocabulary(texts: DataFrame, min_count: int = 3, stopwords: DataFrame | None = None) -> DataFrame:
    """Words with ``freq >= min_count`` numbered from 1 by falling frequency, then first appearance.

    Texts whose tokens still hold ``stopwords`` get the same ids from the result as texts without them.
    """
    freq = token_frequencies(texts, stopwords).where(F.col("freq") >= min_count)
    numbered = number_in_order(freq, [F.col("freq").desc(), F.col("first").asc()], "word_id")
    return numbered.select("word", "freq", F.col("word_id").cast("int").alias("word_id"))


def rare_word_stats(texts: DataFrame, threshold: int = 3, stopwords: DataFrame | None = None) -> DataFrame:
    freq = token_frequencies(texts, stopwords)
    s = freq.agg(F.count("*").alias("n_words"),
                 F.count_if(F.col("freq") < threshold).alias("n_rare"),
                 F.sum("freq").alias("occ"),
                 F.sum(F.when(F.col("freq") < threshold, F.col("freq")).otherwise(0)).alias("rare_occ"))
    has = F.col("n_words") > 0
    return s.select(
        F.when(has, F.col("n_words")).alias("n_words"),
        F.when(has, F.col("n_rare")).alias("n_rare"),
        F.when(has, F.col("n_rare") * 100.0 / F.col("n_words")).alias("rare_word_pct"),
        F.when(has, F.col("rare_occ") * 100.0 / F.col("occ")).alias("rare_occurrence_pct"),
        F.when(has, F.col("n_words") - F.col("n_rare") + 1).alias("vocab_size"))


def map_tokens(df: DataFrame, vocab: DataFrame, tokens_col: str = "tokens", out_col: str = "ids",
               unknown: int | None = None, offset: int = 0, rows: DataFrame | None = None) -> DataFrame:
    """Tokens → vocabulary ids in token order, one row per input row.

    Unknown tokens vanish (``unknown=None``) or become ``unknown``.  Only the
    text's number, the position and the word are exploded and shuffled; the
    text itself and its other columns meet the finished ids in one join.
    They come from ``rows``, which has the same ``text_no``, or else from ``df``.
    Rows without a ``text_no`` are stored with one first.
    """
    if "text_no" not in df.columns:
        df = stored(df.withColumn("text_no", F.monotonically_increasing_id()), "tokens")
    # As in ``remove_stopwords``, the outer form works out the tokens once; an empty array has no place.
    occ = df.select("text_no", F.posexplode_outer(tokens_col).alias("_pos", "word")).where("_pos is not null")
    v = bounded_broadcast(vocab.select("word", (F.col("word_id") + offset).cast("int").alias("_id")), 2_000_000)
    if unknown is None:
        found = occ.join(v, "word")
    else:
        found = occ.join(v, "word", "left").withColumn("_id", F.coalesce("_id", F.lit(unknown)))
    # Place and id share one number, which takes a quarter of the room of a pair.
    in_order = F.sort_array(F.collect_list(F.shiftleft(F.col("_pos").cast("long"), 32).bitwiseOR(F.col("_id").cast("long"))))
    ids = found.groupBy("text_no").agg(F.transform(in_order, lambda x: x.bitwiseAND(0x7FFFFFFF).cast("int")).alias(out_col))
    rows = df.drop(tokens_col) if rows is None else rows
    return (rows.join(ids, "text_no", "left")
              .withColumn(out_col, F.coalesce(out_col, F.array().cast("array<int>"))).drop("text_no"))


def encode_tokens(texts: DataFrame, vocab: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    return map_tokens(texts, vocab, rows=rows).select("content", "split", "ids")


def last_ids(ids, max_len: int = 300) -> Column:
    """The last ``max_len`` values: all that ``pad`` keeps, without its zeros."""
    a = col_(ids)
    n = F.size(a)
    return F.when(n > max_len, F.slice(a, n - max_len + 1, max_len)).otherwise(a)


def pad(ids, max_len: int = 300, side: str = "pre") -> Column:
    """Zeros up to ``max_len`` values, before the ids or after them (``post``); longer arrays keep their last values."""
    if side not in ("pre", "post"):
        raise ValueError(f"side is pre or post, not {side!r}")
    tail = last_ids(ids, max_len)
    zeros = F.array_repeat(F.lit(0), F.greatest(F.lit(max_len) - F.size(col_(ids)), F.lit(0)))
    return F.concat(zeros, tail) if side == "pre" else F.concat(tail, zeros)


def pad_sequences(encoded: DataFrame, max_len: int = 150, side: str = "post") -> DataFrame:
    """Encoded texts at one length: ``post`` as for single predictions, ``pre`` as for training."""
    return encoded.select("content", pad("ids", max_len, side).alias("seq"))


def length_stats(encoded: DataFrame, max_len: int = 300) -> DataFrame:
    rows = encoded.where(F.col("split").isin("train", "validation") & (F.size("ids") > 0))
    n = F.size("ids")
    return rows.agg(F.count("*").alias("n_rows"), F.max(n).cast("int").alias("max_len_seen"),
                    F.avg(n).alias("mean_len"),
                    (F.count_if(n <= max_len) * 100.0 / F.count("*")).alias("pct_within"))


def length_histogram(encoded: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of id counts; the last bin is closed.

    The range (least and greatest length) is one aggregate row read back as two
    numbers; each length then finds its bin arithmetically, corrected against
    the exact bin bounds so floating-point rounding never misplaces an edge.
    """
    rows = encoded.where(F.col("split").isin("train", "validation") & (F.size("ids") > 0))
    lengths = rows.select(F.size("ids").cast("double").alias("len"))
    lo, hi = lengths.agg(F.min("len"), F.max("len")).first()
    spark = encoded.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return frame.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    lower_of = lambda b: F.lit(lo) + (b - 1) * F.lit(width)
    upper_of = lambda b: F.lit(lo) + b * F.lit(width)
    if hi == lo:
        binned = lengths.select(F.lit(1).alias("bin"))
    else:
        b = F.least(F.greatest(F.floor((F.col("len") - lo) / width) + 1, F.lit(1)), F.lit(bins))
        b = F.when((b > 1) & (F.col("len") < lower_of(b)), b - 1).otherwise(b)
        b = F.when((b < bins) & (F.col("len") >= upper_of(b)), b + 1).otherwise(b)
        binned = lengths.select(b.cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("n"))
    frame = frame.select("bin", lower_of(F.col("bin")).alias("lower"), upper_of(F.col("bin")).alias("upper"))
    return (frame.join(counts, "bin", "left")
                 .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def encoder_inputs(tokenized: DataFrame, vocab: DataFrame, max_len: int = 64, unknown: int = 0,
                   pad: int = 1, start: int = 2, end: int = 3) -> DataFrame:
    """Start marker, the first ``max_len - 2`` token ids, end marker, right padding."""
    head = tokenized.withColumn("tokens", F.slice("tokens", 1, max_len - 2))
    mapped = map_tokens(head, vocab, unknown=unknown, offset=3, out_col="_ids")
    body = F.concat(F.array(F.lit(start)), F.col("_ids"), F.array(F.lit(end)))
    valid = F.size(body)
    padded = F.concat(body, F.array_repeat(F.lit(pad), F.lit(max_len) - valid))
    return mapped.select(
        "content", padded.alias("input_ids"), valid.cast("int").alias("valid_length"),
        F.array_repeat(F.lit(0), max_len).alias("segment_ids"),
        F.concat(F.array_repeat(F.lit(1), valid), F.array_repeat(F.lit(0), F.lit(max_len) - valid))
         .alias("attention_mask"))


def drop_empty_sequences(encoded: DataFrame, keep_splits=("test",)) -> DataFrame:
    """Drop rows left without ids, except in ``keep_splits`` (test rows are scored as they are)."""
    return encoded.where(F.col("split").isin(list(keep_splits)) | (F.size("ids") > 0))


def prepare_corpus(texts: DataFrame, vocab: DataFrame, max_len: int = 300, rows: DataFrame | None = None) -> DataFrame:
    """Encoded and padded texts; empty training and validation rows dropped, test rows kept."""
    kept = drop_empty_sequences(map_tokens(texts, vocab, rows=rows))
    return kept.select("content", "split", "label", pad("ids", max_len).alias("seq"))


def class_distribution(prepared: DataFrame) -> DataFrame:
    per = prepared.groupBy("split", "label").agg(F.count("*").alias("n"))
    tot = Window.partitionBy("split")
    return per.withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(tot))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def _texts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Numbered texts with all their tokens, and the stopwords that the vocabulary leaves out."""
    texts = number_texts(read_table(spark, data_dir, "reviews"), with_tokens=True)
    return texts, stopword_table(read_table(spark, data_dir, "stopword_lists"))


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    texts, stopwords = _texts(spark, data_dir)
    return encode_tokens(texts, build_vocabulary(texts, stopwords=stopwords))


def corpus_prep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vocabulary and one table per split; return the prepared rows."""
    out_dir = out_dir or run_dir(spark, "corpus")
    texts, stopwords = _texts(spark, data_dir)
    vocab = build_vocabulary(texts, stopwords=stopwords)
    vocab.write.mode("overwrite").parquet(os.path.join(out_dir, "vocabulary"), compression=COMPRESSION)
    vocab = spark.read.parquet(os.path.join(out_dir, "vocabulary"))
    prepared = prepare_corpus(texts, vocab)
    prepared.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, "prepared"), compression=COMPRESSION)
    return (spark.read.parquet(os.path.join(out_dir, "prepared"))
                 .select("content", "split", "label", "seq"))


def split_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_dataset(rating_corpus(read_table(spark, data_dir, "reviews")))


def keep_alphabet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_alphabet(read_table(spark, data_dir, "reviews"))


def tokenize_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_corpus(read_table(spark, data_dir, "reviews"))


def stopword_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stopword_table(read_table(spark, data_dir, "stopword_lists"))


def remove_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = tokenize_corpus(read_table(spark, data_dir, "reviews"))
    return remove_stopwords(toks, stopword_table(read_table(spark, data_dir, "stopword_lists")))


def build_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    texts, stopwords = _texts(spark, data_dir)
    return build_vocabulary(texts, stopwords=stopwords)


def rare_word_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    texts, stopwords = _texts(spark, data_dir)
    return rare_word_stats(texts, stopwords=stopwords)


def encode_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir)


def pad_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pad_sequences(_encoded(spark, data_dir))


def length_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_stats(_encoded(spark, data_dir))


def length_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_histogram(_encoded(spark, data_dir))


def encoder_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews")
    vocab = build_vocabulary_job(spark, data_dir)
    return encoder_inputs(tokenize_corpus(reviews), vocab)


def rating_corpus_prep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_prep(spark, data_dir)


def class_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_distribution(corpus_prep(spark, data_dir))
