"""Results must not depend on partitioning, and hot paths stay JVM-side."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskframe.operators.ranks import dense_numbering, exact_quantiles
from riskframe.plans.history import bureau_credit_summary


def test_quantiles_ignore_partitioning(spark):
    rng = np.random.default_rng(3)
    # one group holds most rows, as a skewed key would
    pdf = pd.DataFrame({"g": rng.choice(["hot", "b", "c"], 3000, p=[0.8, 0.1, 0.1]),
                        "v": rng.integers(0, 400, 3000).astype(float)})
    df = spark.createDataFrame(pdf)
    expected = {g: grp.v.quantile([0.25, 0.5, 0.75]).tolist() for g, grp in pdf.groupby("g")}
    for parts in (1, 7, 16):
        out = exact_quantiles(df.repartition(parts), ["g"], "v",
                              {"a": 0.25, "b": 0.5, "c": 0.75}).collect()
        for r in out:
            assert [r["a"], r["b"], r["c"]] == expected[r["g"]]


def test_dense_numbering_is_dense(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(9)
    got = sorted((r["k"], r["row_id"]) for r in dense_numbering(df, "k").collect())
    assert [r for _, r in got] == list(range(len(got)))


def test_rollup_plan_has_no_python(spark, sf001):
    plan = bureau_credit_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in plan or "FileScan" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = bureau_credit_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "bureau.parquet" in line][0]
    assert "DAYS_CREDIT_ENDDATE" not in scan and "AMT_CREDIT_SUM" in scan
