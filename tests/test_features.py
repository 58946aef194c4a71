"""Ids, labels, income, encoders and scalers on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from lendscore.operators import encoding as E
from lendscore.operators import income as I
from lendscore.operators import labels as L
from lendscore.operators import transactions as TX
from lendscore.operators.prepare import fit_feature_state


def test_one_person_across_id_spellings(spark):
    cards = spark.createDataFrame([("00000-0000001-2", 0), ("0000000000012", 2), ("0000000000099", None),
                                   (None, 5)], "cnic string, ag int")
    rows = {r["cnic"]: r for r in L.default_labels(cards).collect()}
    assert set(rows) == {"0000000000012", "0000000000099"}
    assert rows["0000000000012"]["defaulter"] == "Yes" and rows["0000000000012"]["worst_aging"] == 2
    assert rows["0000000000099"]["defaulter"] == "No" and rows["0000000000099"]["worst_aging"] is None


def test_trailing_blank_id_stays_distinct(spark):
    cards = spark.createDataFrame([("1234512345671 ", 1), ("1234512345671", 0)], "cnic string, ag int")
    assert L.default_labels(cards).count() == 2


def test_salary_profile_takes_maxima_independently(spark):
    cards = spark.createDataFrame([("11111-1111111-1", 0, 50001), ("1111111111111", 3, 20000),
                                   ("2222222222222", 0, 50000)], "cnic string, ag int, mth_basic_salary long")
    rows = {r["cnic"]: r for r in L.declared_salary_profile(cards).collect()}
    assert rows["1111111111111"]["max_ag"] == 3 and rows["1111111111111"]["mth_basic_salary"] == 50001
    assert rows["1111111111111"]["salary_bracket"] == ">=50" and rows["1111111111111"]["defaulter"] == "Yes"
    assert rows["2222222222222"]["salary_bracket"] == "46-50"


def test_valid_ids_golden(spark):
    deps = spark.createDataFrame([("A", "123456789012"), ("B", "1234567890123"), ("C", "12345678901X2"),
                                  ("D", "1234567890123  "), ("E", None)], "ACCOUNT_NUM string, id_number string")
    loose = {r[0] for r in I.valid_deposit_ids(deps).collect()}
    strict = {r[0] for r in I.valid_deposit_ids(deps, digits_only=True).collect()}
    assert loose == {"B", "C", "D"}
    assert strict == {"B", "D"}


def test_proxy_income_golden(spark):
    rows = [(dt.date(2018, 12, 31), 999.0), (dt.date(2019, 1, 1), 100.0), (dt.date(2019, 3, 1), None),
            (dt.date(2019, 6, 30), 300.0), (dt.date(2019, 7, 1), 999.0)]
    deps = spark.createDataFrame([("A1", "1234567890123", d, b) for d, b in rows],
                                 "ACCOUNT_NUM string, id_number string, Month_deposit date, Avg_Bal double")
    out = I.proxy_income(deps, dt.date(2019, 7, 15)).collect()
    assert len(out) == 1 and out[0]["est_salary"] == 200.0


def test_proxy_income_all_null_balances_gives_null(spark):
    deps = spark.createDataFrame([("A1", "1234567890123", dt.date(2019, 1, 1), None)],
                                 "ACCOUNT_NUM string, id_number string, Month_deposit date, Avg_Bal double")
    out = I.proxy_income(deps, dt.date(2019, 2, 15)).collect()
    assert out[0]["est_salary"] is None


def test_balance_features_months(spark):
    rows = [(dt.date(2018, 9, 1), 10.0), (dt.date(2018, 9, 30), 20.0), (dt.date(2019, 1, 1), 50.0),
            (dt.date(2019, 1, 1), 70.0), (dt.date(2018, 8, 1), 1000.0), (dt.date(2019, 2, 1), 1000.0)]
    deps = spark.createDataFrame([("A1", d, b) for d, b in rows], "ACCOUNT_NUM string, Month_deposit date, Avg_Bal double")
    r = I.balance_features(deps, dt.date(2019, 2, 15)).collect()[0]
    assert r["Avg_Bal_Month1"] == 15.0 and r["Avg_Bal_Month5"] == 60.0
    assert r["Avg_Bal_Month2"] is None
    assert r["avg_deposit_bal"] == 37.5


def test_transaction_features_grains_and_duplicates(spark):
    codes = spark.createDataFrame([(101, "ATM"), (201, "POS"), (601, "FT_in")], "txn_code int, channel string")
    # Monday 2019-01-07 and Sunday 2019-01-13 share a week; 2019-01-14 starts the next.
    rows = [(1, "A", 101, dt.date(2019, 1, 7), 10.0), (1, "A", 101, dt.date(2019, 1, 7), 10.0),
            (2, "A", 101, dt.date(2019, 1, 13), 20.0), (3, "A", 101, dt.date(2019, 1, 14), None),
            (4, "A", 201, dt.date(2019, 1, 14), 5.0), (5, "A", 999, dt.date(2019, 1, 14), 7.0),
            (6, "B", 601, dt.date(2019, 1, 14), 7.0), (7, "C", 101, dt.date(2018, 7, 31), 7.0)]
    txns = spark.createDataFrame(rows, "txn_id long, ACCOUNT_NUM string, txn_code int, value_date date, amount double")
    out = {r["ACCOUNT_NUM"]: r for r in TX.transaction_features(txns, codes, dt.date(2019, 2, 15)).collect()}
    assert set(out) == {"A"}
    a = out["A"]
    assert a["dailyATM_amt"] == 10.0          # 30 over 3 active days
    assert a["weeklyATM_amt"] == 15.0         # 30 over 2 active weeks
    assert a["monthlyATM_amt"] == 30.0
    assert a["weeklyPOS"] == 1.0
    assert a["weeklyUBP_amt"] is None and a["weeklyFT_out"] is None


def test_one_hot_unseen_and_null(spark):
    train = spark.createDataFrame([("C",), ("S",)], "ProductType string")
    levels = E.fit_one_hot(train, ["ProductType"])
    score = spark.createDataFrame([("O",), (None,), ("S",)], "ProductType string")
    out = E.apply_one_hot(score, levels).collect()
    assert levels.output_columns == ["ProductType_C", "ProductType_S"]
    assert [tuple(r) for r in out] == [(0, 0), (0, 0), (0, 1)]


def test_min_max_golden(spark):
    train = spark.createDataFrame([(10.0, 7.0), (20.0, 7.0)], "a double, b double")
    stats = E.fit_min_max(train, ["a", "b"])
    out = E.apply_min_max(spark.createDataFrame([(25.0, 7.0)], "a double, b double"), stats).collect()[0]
    assert out["a"] == 1.5 and out["b"] == 0.0


def test_standard_scale_golden(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = sorted(tuple(r) for r in E.standard_scale(df, ["a", "b"]).collect())
    assert out == [(-1.0, 0.0), (1.0, 0.0)]


def test_unit_norm_rows(spark):
    df = spark.createDataFrame([(3.0, 4.0), (0.0, 0.0)], "a double, b double")
    out = [tuple(r) for r in E.unit_norm_rows(df, ["a", "b"]).collect()]
    assert out == [(0.6, 0.8), (0.0, 0.0)]


def test_quantile_bins_left_closed_and_monotone(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "x double")
    out = [r["x_bin"] for r in E.quantile_bins(df, {"x": 2}, keep=["x"]).orderBy("x").collect()]
    assert out == sorted(out) and out[0] == 0.0 and out[-1] == 1.0
    assert abs(sum(out) - 50) <= 1


def test_ordinal_codes_exact_match(spark):
    df = spark.createDataFrame([("A", "IBG", "O", "OFFICE"), ("B", "ibg", "X", None)],
                               "ACCOUNT_NUM string, BankingGroup string, ProductType string, ADDRESS_TYPE string")
    rows = {r[0]: r for r in E.ordinal_category_codes(df).collect()}
    assert tuple(rows["A"])[1:] == (2, 4, 2)
    assert tuple(rows["B"])[1:] == (None, None, None)


def test_clean_extract_truncates_toward_zero(spark):
    cols = ["acctno", "limit", "cust_class", "O_Code", "marital_status", "Category", "sex", "Defaulter_Code",
            "ID_NUMBER", "Debit_Credit_Cd", "Defaulter", "mth_basic_salary", "Avg_Bal", "Total_Transaction_Amt",
            "Marital_Status_Code", "Category_Code", "Gender_Code", "age"]
    schema = ("acctno string, limit double, cust_class string, O_Code string, marital_status string, "
              "Category string, sex string, Defaulter_Code int, ID_NUMBER string, Debit_Credit_Cd string, "
              "Defaulter string, mth_basic_salary double, Avg_Bal double, Total_Transaction_Amt double, "
              "Marital_Status_Code int, Category_Code int, Gender_Code int, age double")
    base = ["a", 1.0, "A", "1", "S", "X", "F", 0, "1", "D", "No", 100.0]
    df = spark.createDataFrame([tuple(base + [-2.7, 2.7, 0, 1, 0, 30.0]),
                                tuple(base + [1.0, None, 0, 1, 0, 30.0])], schema)
    out = E.clean_exploration_extract(df).collect()
    assert len(out) == 1 and out[0]["Avg_Bal"] == -2 and out[0]["Total_Transaction_Amt"] == 2
    assert list(out[0].asDict()) == cols[10:]


def test_feature_state_json_round_trip(spark):
    from lendscore import config
    from lendscore.operators.prepare import FeatureState
    cols = ["ACCOUNT_NUM", "ID_NUMBER"] + config.CATEGORICAL_PREDICTORS + config.NUMERIC_PREDICTORS
    row = ["A1", "1", "IBG", "C", "OFFICE", "F"] + [1.0] * len(config.NUMERIC_PREDICTORS)
    row2 = ["A2", "2", "Conventional", "S", None, "M"] + [None] * len(config.NUMERIC_PREDICTORS)
    schema = ", ".join(f"{c} {'string' if i < 6 else 'double'}" for i, c in enumerate(cols))
    df = spark.createDataFrame([tuple(row), tuple(row2)], schema)
    state = fit_feature_state(df)
    again = FeatureState.from_json(state.to_json())
    assert again.columns == state.columns
    a = [tuple(r) for r in state.transform(df).collect()]
    b = [tuple(r) for r in again.transform(df).collect()]
    assert a == b
    assert all(math.isfinite(v) for r in a for v in r[2:])


def test_keep_and_drop_columns_tolerate_messy_lists(spark):
    from lendscore.operators.columns import drop_columns, keep_columns
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert keep_columns(df, ["c", "a", "a", "zz"]).columns == ["a", "c"]
    assert drop_columns(df, ["b", "zz", "b"]).columns == ["a", "c"]


def test_profile_features_golden(spark):
    from lendscore.operators.profile import profile_features
    master = spark.createDataFrame([
        (1, "12345-1234567-1", dt.date(1980, 2, 15), " male", dt.date(2009, 2, 15), "IBG", "OFFICE",
         dt.datetime(2018, 1, 1)),
        (2, "1234512345671", dt.date(1980, 2, 15), "F", dt.date(2009, 2, 15), "Conventional", "RESIDENCE",
         dt.datetime(2018, 6, 1)),
        (3, "9999999999999", None, "U", None, "IBG", None, dt.datetime(2018, 6, 1)),
    ], "cif_id long, ID_NUMBER string, date_of_birth date, gender string, relationship_start date, "
       "BankingGroup string, ADDRESS_TYPE string, updated_at timestamp")
    holdings = spark.createDataFrame([
        (1, "1234512345671", "CREDIT_CARD", "Active ", dt.date(2018, 1, 1)),
        (2, "12345-1234567-1", "CREDIT_CARD", "INACTIVE", dt.date(2018, 1, 1)),
        (3, "1234512345671", "LOAN", "Closed ", dt.date(2018, 1, 1)),
        (4, "1234512345671", "SMS_FACILITY", "ACTIVE", dt.date(2018, 1, 1)),
        (5, "1234512345671", "POLICY", "ACTIVE", dt.date(2019, 3, 1)),
    ], "holding_id long, ID_NUMBER string, product string, status string, opened_on date")
    rows = {r["ID_NUMBER"]: r for r in profile_features(master, holdings, dt.date(2019, 2, 15)).collect()}
    a = rows["1234512345671"]
    assert a["gender"] == "F" and a["BankingGroup"] == "Conventional"      # the later record wins
    assert abs(a["nowAge"] - 14245 / 365.25) < 1e-12
    assert a["ACTIVE_CR_CARD"] == 1 and a["INACTIVE_CR_CARD"] == 1
    assert a["NO_OF_LOANS"] == 0 and a["NO_OF_POLICIES"] == 0 and a["SMS_FACILITY"] == 1
    b = rows["9999999999999"]
    assert b["gender"] is None and b["nowAge"] is None and b["CURRENT_ACCT"] == 0


def test_customer_360_one_row_per_account_under_skew(spark):
    from lendscore import config
    from lendscore.operators.profile import customer_360
    cols = ["ACCOUNT_NUM", "ID_NUMBER", "BankingGroup", "ProductType"]
    customers = spark.createDataFrame([("A1", "1111111111111", "IBG", "C")] * 2 + [("A2", "2222222222222", "IBG", "S")],
                                      ", ".join(f"{c} string" for c in cols))
    master = spark.createDataFrame([
        (1, "11111-1111111-1", dt.date(1990, 1, 1), "M", dt.date(2010, 1, 1), "IBG", "OFFICE", dt.datetime(2018, 1, 1)),
        (2, "1111111111111", dt.date(1990, 1, 1), "M", dt.date(2010, 1, 1), "IBG", "HOME", dt.datetime(2018, 2, 1))],
        "cif_id long, ID_NUMBER string, date_of_birth date, gender string, relationship_start date, "
        "BankingGroup string, ADDRESS_TYPE string, updated_at timestamp")
    holdings = spark.createDataFrame([], "holding_id long, ID_NUMBER string, product string, status string, "
                                         "opened_on date")
    deposits = spark.createDataFrame([("A1", dt.date(2019, 1, 1), 10.0)], "ACCOUNT_NUM string, Month_deposit date, "
                                                                         "Avg_Bal double")
    # One hot account with many transactions, a few of them delivered twice.
    txns = spark.createDataFrame([(i % 900, "A1", 101, dt.date(2019, 1, 1 + i % 28), 1.0) for i in range(1000)],
                                 "txn_id long, ACCOUNT_NUM string, txn_code int, value_date date, amount double")
    codes = spark.createDataFrame([(101, "ATM")], "txn_code int, channel string")
    out = customer_360(customers, master, holdings, deposits, txns, codes, dt.date(2019, 2, 15)).collect()
    assert sorted(r["ACCOUNT_NUM"] for r in out) == ["A1", "A2"]
    a1 = {r["ACCOUNT_NUM"]: r for r in out}["A1"]
    assert a1["ADDRESS_TYPE"] == "HOME" and a1["Avg_Bal_Month5"] == 10.0
    assert a1["monthlyATM_amt"] == 900.0 and a1["CURRENT_ACCT"] == 0
    a2 = {r["ACCOUNT_NUM"]: r for r in out}["A2"]
    assert a2["nowAge"] is None and a2["dailyATM_amt"] is None and a2["CURRENT_ACCT"] is None
    assert len(out[0]) == 2 + 13 + 6 + len(config.CHANNEL_FEATURES)
