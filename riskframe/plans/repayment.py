"""Repayment behaviour: monthly delay statuses, roll rates and settled instalments.

Monthly tables repeat rows and sometimes disagree about a month, so every job first settles on
one status per credit and month: the worst delay on record, then closed, then unknown.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.history import attach
from riskframe.plans.common import persist_result
from riskframe.sources.tables import KEY, applicants, load

# Statuses of a month, the one that prevails first: delay classes, closed, unknown.
STATUSES = ["5", "4", "3", "2", "1", "0", "C", "X"]

# The same statuses in the order of the feature columns.
_REPORTED = ["C", "X", "0", "1", "2", "3", "4", "5"]

# Days past due up to which a delay class reaches; anything longer is class 5.
DELAY_CLASSES = {"0": 0, "1": 30, "2": 60, "3": 90, "4": 120}

# An instalment counts as settled when at most this much of it is missing.
ROUNDING = 0.01

INSTALMENT = ["SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "NUM_INSTALMENT_VERSION",
              "DAYS_INSTALMENT", "AMT_INSTALMENT"]


def known_status(status: Column) -> Column:
    """The status as stored, or X where it is missing or no known code."""
    return F.when(status.isin(STATUSES), status).otherwise(F.lit("X"))


def delay_class(days: Column) -> Column:
    """Delay class of the days past due; X where they are missing."""
    out = F.when(days.isNull(), F.lit("X"))
    for status, limit in DELAY_CLASSES.items():
        out = out.when(days <= limit, F.lit(status))
    return out.otherwise(F.lit("5"))


def monthly_status(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per credit and month with the status that prevails among its rows."""
    order = F.array(*[F.lit(s) for s in STATUSES])
    return (rows.groupBy(*keys, "MONTHS_BALANCE")
            .agg(F.min(F.array_position(order, F.col("status"))).alias("_first"))
            .select(*keys, "MONTHS_BALANCE",
                    F.element_at(order, F.col("_first").cast("int")).alias("status")))


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months on record at other lenders and the share of them in each status, per applicant.

    The same rollup per credit is written first; applicants without months get zeros.
    """
    months = monthly_status(load(spark, data_dir, "bureau_balance").select(
        "SK_ID_BUREAU", "MONTHS_BALANCE", known_status(F.col("STATUS")).alias("status")),
        ["SK_ID_BUREAU"])
    credits = months.groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("months"),
        *[F.count_if(F.col("status") == s).alias(f"months_{s}") for s in STATUSES])
    credits = persist_result(spark, credits.select(
        "*", *[(F.col(f"months_{s}") / F.col("months")).alias(f"share_{s}") for s in STATUSES]),
        "bureau-balance-credits")
    owners = load(spark, data_dir, "bureau").select("SK_ID_BUREAU", KEY).distinct()
    total = F.sum("months")
    features = credits.join(owners, "SK_ID_BUREAU").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("BB_CREDITS"), total.alias("BB_MONTHS"),
        *[(F.sum(f"months_{s}") / total).alias(f"BB_STATUS_{s}") for s in _REPORTED])
    return attach(applicants(spark, data_dir).select(KEY), features)


_BUREAU_MONTHS_SQL = """
SELECT SK_ID_BUREAU, MONTHS_BALANCE,
  substr('543210CX', min(CASE WHEN STATUS IN ('5', '4', '3', '2', '1', '0', 'C', 'X')
                         THEN strpos('543210CX', STATUS) ELSE 8 END)::INTEGER, 1) AS status
FROM bureau_balance GROUP BY ALL
"""

BUREAU_BALANCE_ROLLUP_SQL = f"""
WITH a AS (SELECT SK_ID_CURR FROM application_train UNION ALL
           SELECT SK_ID_CURR FROM application_test),
m AS (SELECT b.SK_ID_CURR, m.* FROM ({_BUREAU_MONTHS_SQL}) m
      JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau) b USING (SK_ID_BUREAU))
SELECT a.SK_ID_CURR, count(DISTINCT SK_ID_BUREAU) AS BB_CREDITS, count(status) AS BB_MONTHS,
  {", ".join(f"coalesce(avg((status = '{s}')::INTEGER), 0) AS BB_STATUS_{s}" for s in _REPORTED)}
FROM a LEFT JOIN m ON m.SK_ID_CURR = a.SK_ID_CURR GROUP BY a.SK_ID_CURR
"""


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a credit in one delay class is found in each class a month later, per table."""
    rows = [load(spark, data_dir, "bureau_balance").select(
        F.lit("bureau_balance").alias("source"), F.col("SK_ID_BUREAU").alias("credit"),
        "MONTHS_BALANCE", known_status(F.col("STATUS")).alias("status"))]
    for table in ("pos_cash_balance", "credit_card_balance"):
        rows.append(load(spark, data_dir, table).select(
            F.lit(table).alias("source"), F.col("SK_ID_PREV").alias("credit"), "MONTHS_BALANCE",
            delay_class(F.col("SK_DPD")).alias("status")))
    months = monthly_status(reduce(DataFrame.unionByName, rows), ["source", "credit"])
    # a credit has at most a few hundred months, so the window stays small for every credit
    after = Window.partitionBy("source", "credit").orderBy("MONTHS_BALANCE")
    moves = months.select("source", F.col("status").alias("from_status"),
                          F.lead("status").over(after).alias("to_status"),
                          (F.lead("MONTHS_BALANCE").over(after) - F.col("MONTHS_BALANCE"))
                          .alias("gap")).where(F.col("gap") == 1)
    counts = moves.groupBy("source", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_moves"))
    return counts.withColumn("roll_rate", F.col("n_moves") / F.sum("n_moves").over(
        Window.partitionBy("source", "from_status")))


def _delay_months_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source, SK_ID_PREV AS credit, MONTHS_BALANCE, substr('543210X', min(
  CASE WHEN SK_DPD IS NULL THEN 7 WHEN SK_DPD > 120 THEN 1 WHEN SK_DPD > 90 THEN 2
       WHEN SK_DPD > 60 THEN 3 WHEN SK_DPD > 30 THEN 4 WHEN SK_DPD > 0 THEN 5 ELSE 6 END), 1)
  AS status FROM {table} GROUP BY ALL"""


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH m AS (SELECT 'bureau_balance' AS source, SK_ID_BUREAU AS credit, MONTHS_BALANCE, status
           FROM ({_BUREAU_MONTHS_SQL})
           UNION ALL {_delay_months_sql("pos_cash_balance")}
           UNION ALL {_delay_months_sql("credit_card_balance")}),
v AS (SELECT f.source, f.status AS from_status, t.status AS to_status, count(*) AS n_moves
      FROM m f JOIN m t ON t.source = f.source AND t.credit = f.credit
        AND t.MONTHS_BALANCE = f.MONTHS_BALANCE + 1 GROUP BY ALL)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY source, from_status) AS roll_rate FROM v
"""


def instalment_repayment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, unsettled and unpaid instalments of each applicant, partial payments put together.

    An instalment is settled on the first day by whose end its payments reach the amount due.
    Rows are dealt by instalment, so an applicant with very many of them is spread out.
    """
    ids = applicants(spark, data_dir).select(KEY)
    rows = (load(spark, data_dir, "installments_payments").join(ids, KEY, "left_semi")
            .repartition(*INSTALMENT).distinct())
    day, paid = F.col("DAYS_ENTRY_PAYMENT"), F.col("AMT_PAYMENT")
    rows = rows.withColumn("_paid", F.when(day.isNotNull(), paid))
    by_day = (Window.partitionBy(*INSTALMENT).orderBy("DAYS_ENTRY_PAYMENT")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    due = F.col("AMT_INSTALMENT")
    reached = F.col("_paid").isNotNull() & (F.sum("_paid").over(by_day) >= due - ROUNDING)
    instalments = rows.withColumn("_settled", F.when(reached, day)).groupBy(*INSTALMENT).agg(
        F.min("_settled").alias("settled"), F.coalesce(F.sum("_paid"), F.lit(0.0)).alias("paid"))
    late = F.greatest(F.col("settled") - F.col("DAYS_INSTALMENT"), F.lit(0.0))
    features = instalments.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_instalments"), F.count_if(late > 0).alias("n_late"),
        F.count_if(F.col("settled").isNull()).alias("n_unsettled"),
        F.avg(F.when(F.col("settled").isNotNull(), late)).alias("mean_days_late"),
        F.try_divide(F.sum(F.greatest(due - F.col("paid"), F.lit(0.0))), F.sum(due))
        .alias("unpaid_share"))
    return attach(ids, features)


INSTALMENT_REPAYMENT_BEHAVIOUR_SQL = f"""
WITH a AS (SELECT SK_ID_CURR FROM application_train UNION ALL
           SELECT SK_ID_CURR FROM application_test),
r AS (SELECT DISTINCT {", ".join(INSTALMENT)}, DAYS_ENTRY_PAYMENT AS day, AMT_PAYMENT AS amount
      FROM installments_payments),
p AS (SELECT *, day IS NOT NULL AND amount IS NOT NULL AND NOT isnan(day) AND NOT isnan(amount)
        AS valid FROM r),
t AS (SELECT {", ".join(f"p.{c}" for c in INSTALMENT)}, p.day, p.amount, sum(o.amount) AS total
      FROM p JOIN p o ON {" AND ".join(f"o.{c} = p.{c}" for c in INSTALMENT)} AND o.day <= p.day
      WHERE p.valid AND o.valid GROUP BY ALL),
s AS (SELECT {", ".join(INSTALMENT)}, min(day) AS settled FROM t
      WHERE total >= AMT_INSTALMENT - {ROUNDING} GROUP BY ALL),
i AS (SELECT {", ".join(INSTALMENT)}, coalesce(sum(amount) FILTER (WHERE valid), 0) AS paid
      FROM p GROUP BY ALL),
j AS (SELECT i.*, s.settled, greatest(s.settled - i.DAYS_INSTALMENT, 0) AS late
      FROM i LEFT JOIN s ON {" AND ".join(f"s.{c} = i.{c}" for c in INSTALMENT)})
SELECT a.SK_ID_CURR, count(j.SK_ID_CURR) AS n_instalments,
  count(*) FILTER (WHERE settled > DAYS_INSTALMENT) AS n_late,
  count(*) FILTER (WHERE j.SK_ID_CURR IS NOT NULL AND settled IS NULL) AS n_unsettled,
  coalesce(avg(late) FILTER (WHERE settled IS NOT NULL), 0) AS mean_days_late,
  coalesce(sum(greatest(AMT_INSTALMENT - paid, 0)) / nullif(sum(AMT_INSTALMENT), 0), 0)
    AS unpaid_share
FROM a LEFT JOIN j ON j.SK_ID_CURR = a.SK_ID_CURR GROUP BY a.SK_ID_CURR
"""
