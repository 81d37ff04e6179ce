"""Licence notices in documents: a trained classifier of passages, confirmed by templates.

Every paragraph (line) is read in passages of up to ``3 * STEP`` words that overlap by ``STEP``, so any run
of ``STEP`` words stands whole in one of them.  A passage's words and pairs of
neighbours form a hashed sparse vector, and multinomial logistic regression gives the chance
of each licence family and of none (unknown).  It learns from the notices below, alone and
inside other text, against passages of the corpus.  Half of the corpus passages only serve to calibrate: a
passage states a licence if its chance to do so lies above that of all but ``FALSE_SHARE`` of them, and
reaches ``LEAST``.  (Fewer than ``1 / FALSE_SHARE`` such passages can't tell that share; then ``LEAST`` alone counts.)

The classifier names the families that are likelier than none.  A named family stands if the passage holds enough of one of the family's
templates, and no other family's template fits better.  A passage can state several families.

Everything runs in Spark's own operators.  Null and empty texts have no notices.  A notice that
stands in two paragraphs is reported twice; rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import plain_text, written
from shoplens.sources.tables import read_table

FEATURES = 1 << 14
STEP = 20
# Captures up to three steps of words and goes on after two, or at the end of the line if the third holds its last words.
PASSAGE = (rf"(?=((?:\S++\s++){{0,{3 * STEP - 1}}}\S++))(?:\S++\s*+){{1,{2 * STEP}}}+"
           rf"(?:(?:\S++\s*+){{0,{STEP}}}+\z)?+")
SAMPLED_DOCS = 1000
SAMPLED_PASSAGES = 10_000
FALSE_SHARE = 0.001
# A passage must reach this chance in any case.
LEAST = 0.5
# The share of a template that a passage must hold.
CONFIRMED = 0.75

# The names by which texts refer to a licence, in the languages of the documents.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPLv3", "AGPL-3.0"],
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache 2.0", "Apache-Lizenz", "licence Apache", "licencia Apache"],
    "boost": ["Boost Software License", "BSL-1.0"],
    "bsd": ["BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license", "BSD-Lizenz", "licence BSD", "licencia BSD"],
    "cc": ["Creative Commons", "CC BY", "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC BY-ND 4.0"],
    "epl": ["Eclipse Public License", "EPL-2.0"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0"],
    "isc": ["ISC License", "ISC-Lizenz", "licence ISC", "licencia ISC"],
    "lgpl": ["GNU Lesser General Public License", "LGPL", "LGPLv3", "LGPL-2.1", "LGPL-3.0"],
    "mit": ["MIT License", "MIT licensed", "MIT-Lizenz", "licence MIT", "licencia MIT", "License-Identifier: MIT"],
    "mpl": ["Mozilla Public License", "MPL-2.0", "MPL 2.0"],
    "public_domain": ["CC0", "CC0 1.0", "Unlicense", "released into the public domain", "dedicated to the public domain"],
}
# Sentences that state a licence by its name.
FRAMES = [
    "{}", "Released under the {}.", "Licensed under the {}.", "This project is {}.", "This work is licensed under the {}, version 3.",
    "This software is distributed under the terms of the {}.", "SPDX-License-Identifier: {}", "License: {}",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.", "The code is available under {}.",
    "Dieses Werk steht unter der {}.", "Veröffentlicht unter der {}.", "Publié sous {}.", "Ce logiciel est distribué sous {}.",
    "Publicado bajo la {}.", "Este programa se distribuye bajo {}.",
]
# Clauses of the licences and of the headers that they ask for.
CLAUSES = [
    ("apache", "you may not use this file except in compliance with the License"),
    ("apache", "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("public_domain", "This is free and unencumbered software released into the public domain"),
    ("public_domain", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
    ("public_domain", "the author has waived all copyright and related or neighboring rights"),
]
# Sentences that use the same words without stating a licence.
OTHER_USES = [
    "She renewed her driving licence at the town hall last week.",
    "The bar lost its license to sell alcohol after the inspection.",
    "Fishing here needs a licence and the permission of the owner.",
    "The warranty covers repairs for two years after the purchase.",
    "He was released without charge after the court heard the version of the witness.",
    "Copyright disputes between the two publishers went on for years.",
    "The general public was not allowed to use the work rooms.",
    "Police issued a warrant for the arrest of the suspect.",
    "Researchers at MIT published a study of the river.",
    "The Apache helicopter landed behind the village.",
    "A creative boost for the commons came from the new mayor.",
    "Der Verein verlor seine Lizenz nach dem Urteil.",
    "Elle a obtenu une licence de lettres à Lyon.",
    "Perdió la licencia de conducir el año pasado.",
]


def _terms(text: str) -> F.Column:
    """The words of a text and its pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def with_pairs(w: F.Column) -> F.Column:
        pairs = F.greatest(F.size(w) - 1, F.lit(0))
        return F.concat(w, F.zip_with(F.slice(w, 1, pairs), F.slice(w, 2, pairs), lambda a, b: F.concat(a, F.lit(" "), b)))

    # As the only element of an array, the words are computed once for all their uses.
    return F.element_at(F.transform(F.array(words), with_pairs), 1)


def passages(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (line number from 0) and passage: all text, in overlapping runs of words."""
    lines = docs.select("doc_id", F.posexplode(F.split(plain_text(), r"\r\n|\r|\n")).alias("paragraph", "line"))
    return lines.select("doc_id", "paragraph", F.explode(F.regexp_extract_all("line", F.lit(PASSAGE), F.lit(1))).alias("passage"))


def _templates(spark: SparkSession) -> DataFrame:
    """One row with all templates: the names and clauses of every family."""
    rows = [(family, name) for family, names in NAMES.items() for name in names] + CLAUSES
    terms = spark.createDataFrame(rows, "family string, text string").select("family", F.array_distinct(_terms("text")).alias("terms"))
    return terms.agg(F.collect_list(F.struct("family", "terms")).alias("templates"))


def _compared(found: DataFrame) -> DataFrame:
    """Add ``fits``: for every template its family, and the share of its terms that the passage holds."""
    fits = F.transform("templates", lambda t: F.struct(
        t["family"].alias("family"), (F.size(F.array_intersect(t["terms"], F.col("terms"))) / F.size(t["terms"])).alias("share")))
    return found.join(F.broadcast(_templates(found.sparkSession))).withColumn("fits", fits).drop("templates")


def _sampled_passages(docs: DataFrame) -> DataFrame:
    """Passages that fit no template, from a bounded number of documents chosen by a hash of their id; numbered from 0."""
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCS)
    some = (passages(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("passage").distinct()
            .orderBy(F.xxhash64("passage"), "passage").limit(SAMPLED_PASSAGES).withColumn("terms", _terms("passage")))
    free = _compared(some).where(~F.exists("fits", lambda fit: fit["share"] >= CONFIRMED))
    return free.select("passage", (F.row_number().over(Window.orderBy(F.xxhash64("passage"), "passage")) - 1).alias("n"))


def _examples(docs: DataFrame, families: list[str]) -> DataFrame:
    """terms, label and calibrate: notices by family, alone and inside other text, and other text with label 0."""
    spark = docs.sparkSession
    other = written(_sampled_passages(docs), "licence-other-text")
    stated = [(family, frame.format(name)) for family, names in NAMES.items() for name in names for frame in FRAMES] + CLAUSES * 8
    notices = spark.createDataFrame([(n, float(families.index(family)), text) for n, (family, text) in enumerate(stated)],
                                    "n int, label double, notice string")
    # Only passages that don't calibrate surround the notices.
    learned = other.where("n % 2 = 0").withColumn("n", F.expr("n div 2"))
    around = F.split("passage", " ")
    before = F.array_join(F.slice(around, 1, F.col("n") % (2 * STEP)), " ")
    after = F.array_join(F.slice(around, F.col("n") % (2 * STEP) + 1, 2 * STEP - F.col("n") % (2 * STEP)), " ")
    inside = notices.join(learned, "n").select("label", F.concat_ws(" ", before, "notice", after).alias("text"))
    uses = spark.createDataFrame([(0.0, text) for text in OTHER_USES * 10], "label double, text string")
    known = notices.select("label", F.col("notice").alias("text")).unionByName(inside).unionByName(uses).withColumn("calibrate", F.lit(False))
    rest = other.select(F.lit(0.0).alias("label"), F.col("passage").alias("text"), (F.col("n") % 2 == 1).alias("calibrate"))
    return known.unionByName(rest).select(_terms("text").alias("terms"), "label", "calibrate")


def train(docs: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its families (the first is unknown) and the chance to state a licence that a passage must reach."""
    families = ["unknown", *sorted(NAMES)]
    examples = written(_examples(docs, families), "licence-examples")
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    learner = LogisticRegression(family="multinomial", regParam=0.001, maxIter=40)
    fitted = learner.fit(hashing.transform(examples.where("not calibrate")).coalesce(1))
    model = PipelineModel([hashing, fitted])
    stated = 1 - F.element_at(vector_to_array("probability"), 1)
    bound = model.transform(examples.where("calibrate")).agg(
        F.when(F.count("*") * FALSE_SHARE >= 1, F.percentile(stated, F.lit(1 - FALSE_SHARE)))).first()[0]
    return model, families, max(LEAST, bound or 0.0)


def licence_notices(docs: DataFrame) -> DataFrame:
    """Every licence notice: doc_id, paragraph, family, probability, template_share, passage.

    ``probability`` is the chance that the passage states a licence, ``template_share`` the share of the
    family's best template that it holds.  Where passages of one paragraph agree, the likeliest is returned.
    """
    model, families, least = train(docs)
    scored = model.transform(passages(docs).withColumn("terms", _terms("passage"))).select(
        "doc_id", "paragraph", "passage", "terms", vector_to_array("probability").alias("chances"))
    stated = scored.withColumn("probability", 1 - F.element_at("chances", 1)).where(F.col("probability") >= least)
    named = F.filter(F.arrays_zip(F.array(*map(F.lit, families)).alias("family"), F.col("chances").alias("chance")),
                     lambda x: x["chance"] > F.element_at("chances", 1))
    best = F.array_max(F.transform("fits", lambda fit: fit["share"]))
    own = F.array_max(F.transform(F.filter("fits", lambda fit: fit["family"] == F.col("family")), lambda fit: fit["share"]))
    return (_compared(stated).withColumn("best", best).where(F.col("best") >= CONFIRMED)
            .withColumn("family", F.explode(F.transform(named, lambda x: x["family"]))).withColumn("template_share", own)
            .where((F.col("template_share") >= CONFIRMED) & (F.col("template_share") == F.col("best")))
            .groupBy("doc_id", "paragraph", "family")
            .agg(F.max("probability").alias("probability"), F.max("template_share").alias("template_share"),
                 F.max_by("passage", F.struct("probability", "passage")).alias("passage")))


def licence_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))
