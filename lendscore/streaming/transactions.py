"""Channel features kept current while the transaction feed streams in.

Plan (Structured Streaming, one query):

1. ``readStream`` of the feed folder (files arrive in load order);
2. keep rows whose ``value_date`` is in the feature window;
3. ``dropDuplicatesWithinWatermark(txn_id)`` with a watermark on ``txn_ts``
   of 61 days: rows arrive at most 60 days after ``txn_ts``, so a repeated
   id is always recognised and no in-window row is ever dropped as late;
4. stream-static join with the channel lookup;
5. streaming aggregation to one row of activity per account in update mode;
   partial aggregation keeps a hot account from landing in one task;
6. ``foreachBatch``: turn the changed accounts' activity into features and
   upsert them into the feature table by ``ACCOUNT_NUM``.

A batch reads its own rows, the state of the accounts they touch, and the
feature table, which has one row per account; it costs the same however many
batches came before.  Source offsets and state live in the checkpoint, so a
restart resumes without losing or repeating rows.  Each batch writes a new
version of the table from the one before it, so a replayed batch gives the same
table and readers never see half of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscore import config
from lendscore.functions.dates import in_trailing_months
from lendscore.operators.transactions import FEATURE_COLUMNS, account_activity, features_from_activity
from lendscore.sources.tables import new_version, newest_version, subfolders

WATERMARK = "61 days"
FEATURE_SCHEMA = "ACCOUNT_NUM string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)


def feed_schema() -> T.StructType:
    return T.StructType([
        T.StructField("txn_id", T.LongType()), T.StructField("ACCOUNT_NUM", T.StringType()),
        T.StructField("txn_code", T.IntegerType()), T.StructField("txn_ts", T.TimestampType()),
        T.StructField("value_date", T.DateType()), T.StructField("amount", T.DoubleType()),
        T.StructField("Debit_Credit_Cd", T.StringType()), T.StructField("terminal_id", T.StringType()),
        T.StructField("narrative", T.StringType()), T.StructField("load_ts", T.TimestampType()),
    ])


def current_features(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The feature table after the latest batch, or after the latest one numbered below ``before``."""
    batches = sorted((int(name.split("=")[1]) for name in subfolders(spark, f"{state_dir}/features")), reverse=True)
    for batch in batches:
        if before is None or batch < before:
            try:
                return spark.read.schema(FEATURE_SCHEMA).parquet(newest_version(spark, f"{state_dir}/features/batch={batch}"))
            except FileNotFoundError:   # a batch that was cut off
                continue
    return spark.createDataFrame([], FEATURE_SCHEMA)


class _FeatureWriter:
    """Writes the feature table of each batch and removes its own tables once two newer ones exist."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        whole = F.struct(*FEATURE_COLUMNS)
        # The batch is used once: using it again would repeat the stateful plan.
        new = features_from_activity(batch).select("ACCOUNT_NUM", whole.alias("new"))
        old = current_features(spark, self.state_dir, before=batch_id).select("ACCOUNT_NUM", whole.alias("old"))
        table = old.join(new, "ACCOUNT_NUM", "full").select("ACCOUNT_NUM", F.coalesce("new", "old").alias("f"))
        path = new_version(f"{self.state_dir}/features/batch={batch_id}")
        table.select("ACCOUNT_NUM", "f.*").write.parquet(path)
        self.written.append(path)
        while len(self.written) > 2:
            folder = spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def start_feature_stream(spark: SparkSession, feed_path: str, codes: DataFrame, state_dir: str,
                         as_of=config.DEFAULT_AS_OF, months: int = 6, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(feed_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(feed_path)
    lookup = codes.select("txn_code", "channel").where(F.col("channel").isin(config.FEATURE_CHANNELS))
    unique = (feed.where(in_trailing_months("value_date", as_of, months))
              .withWatermark("txn_ts", WATERMARK)
              .dropDuplicatesWithinWatermark(["txn_id"]))
    writer = (account_activity(unique.join(lookup, "txn_code", "inner")).writeStream.outputMode("update")
              .option("checkpointLocation", f"{state_dir}/checkpoint")
              .foreachBatch(_FeatureWriter(state_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_feature_stream(spark: SparkSession, feed_path: str, codes: DataFrame, state_dir: str,
                       as_of=config.DEFAULT_AS_OF, months: int = 6, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available in the feed, then return the feature table."""
    query = start_feature_stream(spark, feed_path, codes, state_dir, as_of, months, files_per_batch)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return current_features(spark, state_dir)
