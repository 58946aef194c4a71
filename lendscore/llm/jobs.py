"""The operators applied to a folder of tables, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.llm import (
    byte_pair_encoding as bpe,
    html_text,
    mixing,
    near_duplicates as nd,
    packing,
    phrases,
    quality_classifier,
    quality_rules,
    secrets,
    token_counts,
    toxicity,
    vector_duplicates,
)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _documents_in_small_batches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents, handed to Python functions about a megabyte at a time.

    Tokens take many times the memory of their text, and by default a worker
    gets 10,000 texts at once, however long.  The setting must hold when the
    result is computed, so it stays on the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 20))
    return _documents(spark, tables)


def fold(doc_id: Column) -> Column:
    """One of five folds by a checksum of the id; fold 0 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80% or more."""
    return nd.near_duplicates(_documents(spark, tables), width=2)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labels outside fold 0."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = quality_classifier.quality_scores(
        _documents(spark, tables), labels, learn=fold(F.col("id")) != 0, part=fold(F.col("id")) - 1)
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = bpe.vocabulary("byte_bpe_50k.json")
    ids = _documents_in_small_batches(spark, tables).select("doc_id", bpe.encode_text(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of training sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_documents(spark, tables), bpe.vocabulary("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = secrets.scan_secrets(_documents(spark, tables))
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    named = F.filter("spans", lambda s: s["order"] < len(secrets.KINDS))
    return found.select("doc_id", *(of_kind(k[0]).alias(f"n_{k[0]}") for k in secrets.KINDS),
                        F.sha2(secrets.describe(named), 256).alias("base_sha256"),
                        secrets.describe(F.col("spans")).alias("spans"),
                        count(lambda s: s["example"]).alias("n_examples"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a 2,048-token context."""
    counts = _documents(spark, tables).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), bpe.vocabulary("word_bpe_49k.json")).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def adaptive_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and the verdict of the rules that adapt to language and source."""
    return quality_rules.quality_rules(_documents(spark, tables))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_duplicates.vector_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels outside fold 0."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = toxicity.toxicity_scores(
        _documents(spark, tables), labels, learn=fold(F.col("id")) != 0, part=fold(F.col("id")) - 1)
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_windows")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes of each document, sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_sources(_documents(spark, tables))


def frequent_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases per language whose words hold together best."""
    return phrases.collocations(_documents(spark, tables))
