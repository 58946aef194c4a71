"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, tables) and returns the documents it keeps, as
the table that the next stage reads.  The last one returns packed sequences.
Rejected documents are gone, so later stages spend nothing on them.

Every stage judges each row by itself, whatever its id.  Null, empty and blank
texts have no words and fail the quality rules.  Repeated rows and repeated
texts are near-duplicates of each other, so one of them stays.  Other columns
than those of documents are dropped, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.llm import byte_pair_encoding as bpe
from lendscore.llm import near_duplicates, packing, quality_classifier, quality_rules, secrets
from lendscore.llm.jobs import fold
from lendscore.llm.storage import store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents below this probability of good quality are dropped.
LEAST_QUALITY = 0.3


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key ``row`` of their own; ids may repeat or be missing.

    The key is a row's place in the files that hold the table, so the texts
    needn't be written again.  Only documents that don't come from files are.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("row")
    try:
        return docs.select(*COLUMNS, place)
    except AnalysisException:
        return store(spark, docs.select(*COLUMNS), "documents").select(*COLUMNS, place)


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The keyed documents whose verdict is ``kept``."""
    return docs.join(verdicts.filter("kept").select("row"), "row", "left_semi").select(*COLUMNS)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that pass the adaptive quality rules."""
    docs = _keyed(spark, docs)
    return _only(docs, quality_rules.quality_rules(docs, id_col="row"))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the classifier finds good, learned from the labels outside fold 0.

    Without labels for any of the documents there is nothing to learn, and all stay.
    """
    docs = _keyed(spark, docs)
    # Labels belong to ids and scores to rows, so the key holds both.
    key = F.struct("doc_id", "row").alias("key")
    labels = spark.read.parquet(f"{tables}/labels.parquet").join(docs.select("doc_id", "row"), "doc_id").select(key, "quality")
    if labels.filter(F.col("quality").isNotNull() & (fold(F.col("key.doc_id")) > 1)).isEmpty():
        return docs.select(*COLUMNS)
    part = fold(F.col("id.doc_id"))
    scores = quality_classifier.quality_scores(docs.select(key, "text"), labels, learn=part != 0, part=part - 1, id_col="key")
    return _only(docs, scores.select("key.row", (F.col("score") >= LEAST_QUALITY).alias("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles: that with the smallest id."""
    docs = _keyed(spark, docs)
    groups = near_duplicates.near_duplicates(docs, id_col="row", width=5, share=80).select("row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.join(docs.select("row", "doc_id"), "row").groupBy("component_id").agg(first.alias("first"))
    return _only(docs, kept.select("first.row", F.lit(True).alias("kept")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials by a mark, except examples that many owners share."""
    docs = _keyed(spark, docs)
    found = secrets.scan_secrets(docs, id_col="row").filter(F.exists("spans", lambda s: ~s["example"]))
    out = docs.join(found, "row", "left")
    out = out.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        secrets.redact(F.col("text"), F.col("spans"))))
    return out.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(
        F.length("text").cast("long"))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 2,048 tokens."""
    path = bpe.vocabulary("byte_bpe_50k.json")
    return packing.pack_documents(docs, path, end_id=bpe.load_encoder(path).special["<|endoftext|>"])


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of tables; each result is a written table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
