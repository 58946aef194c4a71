"""Ingestion jobs: monthly card workbooks and the tab-separated customer extract.

Both force text types for ids (national ids, account and card numbers keep
leading zeros, dashes and blanks) and write a typed parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendscore.sources.delimited import customer_extract_schema, read_delimited
from lendscore.sources.workbooks import read_workbooks

PORTFOLIO_SHEET = "Cards Portfolio"


def card_portfolio_schema() -> T.StructType:
    """The 28 columns of the monthly card portfolio, ids as text."""
    s, d, dt, i, lg = T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(), T.LongType()
    cols = [("portfolio_month", dt), ("branch_code", s), ("card_num", s), ("cnic", s), ("ACCOUNT_NUM", s),
            ("card_type", s), ("product_code", s), ("card_status", s), ("open_date", dt), ("expiry_date", dt),
            ("credit_limit", d), ("outstanding_bal", d), ("min_due", d), ("last_payment_amt", d),
            ("last_payment_date", dt), ("cycle_day", i), ("dpd", i), ("bucket_desc", s), ("ag", i),
            ("cash_limit", d), ("reward_points", lg), ("emp_type", s), ("city", s), ("mobile_flag", s),
            ("statement_pref", s), ("designation", s), ("mth_basic_salary", lg), ("remarks", s)]
    return T.StructType([T.StructField(n, t) for n, t in cols])


def ingest_card_portfolio(spark: SparkSession, workbook_folder: str, output_path: str | None = None) -> DataFrame:
    """Read every monthly workbook of the folder into one typed table.

    When ``output_path`` is given the table is written there partitioned by
    ``portfolio_month``; with dynamic partition overwrite a rerun replaces
    only the months it reads, and the written table is returned.
    """
    cards = read_workbooks(spark, workbook_folder, card_portfolio_schema(), sheet_prefix=PORTFOLIO_SHEET)
    if output_path is None:
        return cards
    (cards.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("portfolio_month").parquet(output_path))
    written = spark.read.parquet(output_path)
    return written.select(*[c.name for c in card_portfolio_schema().fields])


def ingest_customer_extract(spark: SparkSession, extract_path: str, output_path: str | None = None,
                            sep: str = "\t", mode: str = "errorifexists") -> DataFrame:
    """Read the customer extract with its explicit schema (header required).

    When ``output_path`` is given the typed table is written there (an
    existing table is kept unless ``mode`` says otherwise) and the written
    table is returned.
    """
    extract = read_delimited(spark, extract_path, customer_extract_schema(), sep=sep, multi_line=False)
    if output_path is None:
        return extract
    extract.write.mode(mode).parquet(output_path)
    return spark.read.parquet(output_path)
