"""Business constants and defaults shared by the jobs.

All band intervals are right-closed ``(lo, hi]``.  Values here are the
lending policy: change them here (or pass replacements to the operators)
rather than in the jobs.
"""

from __future__ import annotations

import datetime as _dt
import math

DEFAULT_AS_OF = _dt.date(2019, 2, 15)

# Five risk tiers of the default probability: edges and labels, right-closed.
RISK_TIER_EDGES = [-1.0, 0.2, 0.4, 0.6, 0.8, math.inf]
RISK_TIER_LABELS = ["Very Low Risk", "Low Risk", "Medium Risk", "High Risk", "Very High Risk"]

# Three risk bands used by the limit policy, cut from the probability.
RISK_BAND_EDGES = [0.0, 0.6, 0.8, 1.0]
RISK_BAND_LABELS = ["Low-Medium", "High", "Very High"]

# Income (proxy salary) bands of the limit policy.
SALARY_BAND_EDGES = [-1.0, 20000, 30000, 40000, 50000, 60000, 70000, 80000, 90000, 100000, math.inf]
SALARY_BAND_LABELS = ["<=20", ">20>30", ">30>40", ">40>50", ">50>60",
                      ">60>70", ">70>80", ">80>90", ">90>100", ">100"]

# Declared monthly salary brackets of card holders.
SALARY_BRACKET_EDGES = [-1.0, 20000, 25000, 30000, 35000, 40000, 45000, 50000, math.inf]
SALARY_BRACKET_LABELS = ["<=20", "21-25", "26-30", "31-35", "36-40", "41-45", "46-50", ">=50"]

# Limit multiplier per (salary band, risk band): Low-Medium, High, Very High.
# Income of 20,000 or less has no row, so such accounts get no limit.
POLICY_MULTIPLIERS = {
    ">20>30": (1.5, 0.5, 0.0),
    ">30>40": (1.5, 0.5, 0.0),
    ">40>50": (2.0, 1.0, 0.5),
    ">50>60": (2.0, 1.0, 0.5),
    ">60>70": (2.5, 1.0, 0.5),
    ">70>80": (3.0, 1.0, 0.5),
    ">80>90": (4.0, 1.0, 0.5),
    ">90>100": (4.0, 1.0, 0.5),
    ">100": (5.0, 1.0, 0.5),
}

# Fixed ordinal codes of three categoricals; anything else maps to null.
BANKING_GROUP_CODES = {"Conventional": 1, "IBG": 2}
PRODUCT_TYPE_CODES = {"C": 1, "S": 2, "R": 3, "O": 4}
ADDRESS_TYPE_CODES = {"RESIDENCE": 1, "OFFICE": 2, "PERMANENT": 3, "TEMPORARY": 4}

# The four nominal predictors and the 28 numeric predictors of the model,
# in the order of the delivered customer feature extract.
CATEGORICAL_PREDICTORS = ["BankingGroup", "ProductType", "ADDRESS_TYPE", "gender"]
NUMERIC_PREDICTORS = [
    "relationship", "accountOpAge", "nowAge", "Avg_Bal_Month5", "CURRENT_ACCT",
    "SAVING_ACCT", "avg_deposit_bal", "SMS_FACILITY", "NO_OF_LOANS", "INACTIVE_CR_CARD",
    "ACTIVE_CR_CARD", "INTERNET_BANKING", "NO_OF_POLICIES", "CR_CARD_CUST_LIMIT", "sm_debit",
    "dailyATM_amt", "weeklyATM_amt", "monthlyATM_amt", "weeklyPOS", "weeklyUBP_amt",
    "monthlyUBP_amt", "weeklyUBP", "weeklyCCBLP_amt", "monthlyCCBLP", "dailyFT_out_amt",
    "weeklyFT_out_amt", "monthlyFT_out_amt", "weeklyFT_out",
]

# Payment channels with features, and (channel, grain, measure) per feature
# column, in the order of the extract.  measure "amt" is the amount per
# active period, "cnt" the transaction count per active period.
FEATURE_CHANNELS = ["ATM", "POS", "UBP", "CCBLP", "FT_out"]
CHANNEL_FEATURES = [
    ("dailyATM_amt", "ATM", "day", "amt"),
    ("weeklyATM_amt", "ATM", "week", "amt"),
    ("monthlyATM_amt", "ATM", "month", "amt"),
    ("weeklyPOS", "POS", "week", "cnt"),
    ("weeklyUBP_amt", "UBP", "week", "amt"),
    ("monthlyUBP_amt", "UBP", "month", "amt"),
    ("weeklyUBP", "UBP", "week", "cnt"),
    ("weeklyCCBLP_amt", "CCBLP", "week", "amt"),
    ("monthlyCCBLP", "CCBLP", "month", "cnt"),
    ("dailyFT_out_amt", "FT_out", "day", "amt"),
    ("weeklyFT_out_amt", "FT_out", "week", "amt"),
    ("monthlyFT_out_amt", "FT_out", "month", "amt"),
    ("weeklyFT_out", "FT_out", "week", "cnt"),
]

# Exploration extract: identifiers and raw codes that are dropped, amounts
# truncated to whole numbers, and the numeric predictors kept.
EXTRACT_DROPPED = ["acctno", "limit", "cust_class", "O_Code", "marital_status", "Category",
                   "sex", "Defaulter_Code", "ID_NUMBER", "Debit_Credit_Cd"]
EXTRACT_TRUNCATED = ["Avg_Bal", "Total_Transaction_Amt"]
EXTRACT_PREDICTORS = ["mth_basic_salary", "Avg_Bal", "Total_Transaction_Amt",
                      "Marital_Status_Code", "Category_Code", "Gender_Code", "age"]

# Zero-based positions of cnic, ag and mth_basic_salary in the card portfolio.
PORTFOLIO_POSITIONS = [3, 18, 26]

# Product codes of the product holdings table counted per person.
PRODUCT_COUNTS = ["CURRENT_ACCT", "SAVING_ACCT", "LOAN", "POLICY", "CREDIT_CARD",
                  "INTERNET_BANKING", "SMS_FACILITY"]
