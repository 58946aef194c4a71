"""Person profiles and the combined per-account feature table.

Every source is first reduced to one row per join key (person or account)
with aggregates, then left-joined, so the combined table has exactly one row
per account however skewed the sources are.  The account-keyed joins share
one hash partitioning of ``ACCOUNT_NUM`` and run first, so the account side
is shuffled once before the person profile is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.functions import normalize_id
from lendscore.operators.income import balance_features
from lendscore.operators.transactions import FEATURE_COLUMNS, transaction_features

PROFILE_COUNTS = ["CURRENT_ACCT", "SAVING_ACCT", "NO_OF_LOANS", "NO_OF_POLICIES",
                  "ACTIVE_CR_CARD", "INACTIVE_CR_CARD", "SMS_FACILITY", "INTERNET_BANKING"]
PROFILE_COLUMNS = ["ID_NUMBER", "nowAge", "relationship", "gender", "BankingGroup",
                   "ADDRESS_TYPE"] + PROFILE_COUNTS


def clean_gender(col) -> F.Column:
    """'M' or 'F' from the many spellings in the master; anything else null."""
    g = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return (F.when(g.isin("M", "MALE"), F.lit("M"))
            .when(g.isin("F", "FEMALE"), F.lit("F")))


def latest_master_record(master: DataFrame) -> DataFrame:
    """The most recently updated record per person (ties: larger cif_id).

    A ``max`` over a struct is an ordinary aggregate, so it is computed
    partially before the shuffle rather than sorting each person's records.
    """
    rec = F.struct("updated_at", "cif_id", "date_of_birth", "relationship_start", "gender",
                   "BankingGroup", "ADDRESS_TYPE")
    return (master
            .groupBy(normalize_id("ID_NUMBER").alias("ID_NUMBER"))
            .agg(F.max(rec).alias("r"))
            .select("ID_NUMBER", "r.*"))


def product_counts(holdings: DataFrame, as_of) -> DataFrame:
    """Counts of open products per person at ``as_of``."""
    status = F.upper(F.trim("status"))
    product = F.col("product")
    live = holdings.where((F.col("opened_on") <= F.lit(as_of)) & (status != "CLOSED"))

    def n(cond):
        return F.count_if(cond).cast("int")

    return (live.groupBy(normalize_id("ID_NUMBER").alias("ID_NUMBER"))
            .agg(n(product == "CURRENT_ACCT").alias("CURRENT_ACCT"),
                 n(product == "SAVING_ACCT").alias("SAVING_ACCT"),
                 n(product == "LOAN").alias("NO_OF_LOANS"),
                 n(product == "POLICY").alias("NO_OF_POLICIES"),
                 n((product == "CREDIT_CARD") & (status == "ACTIVE")).alias("ACTIVE_CR_CARD"),
                 n((product == "CREDIT_CARD") & (status == "INACTIVE")).alias("INACTIVE_CR_CARD"),
                 F.max(F.when(product == "SMS_FACILITY", 1).otherwise(0)).cast("int").alias("SMS_FACILITY"),
                 F.max(F.when(product == "INTERNET_BANKING", 1).otherwise(0)).cast("int")
                 .alias("INTERNET_BANKING")))


def profile_features(master: DataFrame, holdings: DataFrame, as_of) -> DataFrame:
    """Per person: age, tenure, demographics and open-product counts."""
    rec = latest_master_record(master)
    years = F.lit(365.25)
    people = rec.select(
        "ID_NUMBER",
        (F.datediff(F.lit(as_of), F.col("date_of_birth")) / years).alias("nowAge"),
        (F.datediff(F.lit(as_of), F.col("relationship_start")) / years).alias("relationship"),
        clean_gender("gender").alias("gender"),
        "BankingGroup", "ADDRESS_TYPE")
    counts = product_counts(holdings, as_of)
    out = people.join(counts, "ID_NUMBER", "left")
    return out.select(*PROFILE_COLUMNS[:6],
                      *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in PROFILE_COUNTS])


def customer_360(customers: DataFrame, master: DataFrame, holdings: DataFrame,
                 deposits: DataFrame, txns: DataFrame, codes: DataFrame, as_of) -> DataFrame:
    """One row per distinct account with profile, balance and channel features."""
    accounts = customers.select("ACCOUNT_NUM", "ID_NUMBER").dropDuplicates(["ACCOUNT_NUM"])
    prof = profile_features(master, holdings, as_of).withColumnRenamed("ID_NUMBER", "__pid")
    bal = balance_features(deposits, as_of)
    txn = transaction_features(txns, codes, as_of)
    # Account-keyed sources first: the deduplicated accounts, the balance
    # aggregate and the channel aggregate are all hash-partitioned on
    # ACCOUNT_NUM, so these joins add no shuffle; the person profile is
    # joined last, with one shuffle of the combined rows.
    joined = (accounts
              .join(bal, "ACCOUNT_NUM", "left")
              .join(txn, "ACCOUNT_NUM", "left")
              .join(prof, normalize_id("ID_NUMBER") == F.col("__pid"), "left"))
    bal_cols = [c for c in bal.columns if c != "ACCOUNT_NUM"]
    return joined.select("ACCOUNT_NUM", "ID_NUMBER", *PROFILE_COLUMNS[1:], *bal_cols, *FEATURE_COLUMNS)
