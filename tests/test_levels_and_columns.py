"""Categories and columns that are easy to lose: many levels, near-equal names, large ids."""

import os

from pyspark.sql import functions as F

from riskframe.operators.history import level_shares
from riskframe.operators.profile import distinct_counts
from riskframe.plans.applicants import one_hot_encoding
from riskframe.plans.profiling import column_type_inventory, find_duplicate_columns
from riskframe.sources.tables import ALL_TABLES, load


def test_shares_of_a_column_with_very_many_levels(spark):
    rows = spark.range(6000).select((F.col("id") % 2).alias("SK_ID_CURR"),
                                    F.concat(F.lit("shop "), "id").alias("SHOP"))
    shares = level_shares(rows, ["SHOP"], "P_").persist()
    assert shares.count() == 2 * 6000
    assert shares.where("share > 0").select("share").distinct().collect()[0][0] == 1 / 3000
    assert shares.where("feature = 'P_SHOP_shop 7' AND share > 0").first()["SK_ID_CURR"] == 1


def test_levels_that_differ_only_by_case_stay_apart(spark, odd_dir, tmp_path):
    for table in ("application_train", "application_test"):
        rows = load(spark, odd_dir, table)
        suite = F.when(F.col("SK_ID_CURR") % 2 == 0, "family").otherwise("Family")
        rows.withColumn("NAME_TYPE_SUITE", F.when(F.col("SK_ID_CURR") % 5 == 0, "Alone")
                        .otherwise(suite)).write.parquet(str(tmp_path / f"{table}.parquet"))
    out = one_hot_encoding(spark, str(tmp_path)).where("feature LIKE 'NAME_TYPE_SUITE%'")
    ones = {r["feature"]: r["n"] for r in out.groupBy("feature").agg(F.sum("value").alias("n"))
            .collect()}
    assert set(ones) == {"NAME_TYPE_SUITE_Family", "NAME_TYPE_SUITE_family"}
    assert min(ones.values()) > 0


def test_large_neighbouring_ids_are_distinct(spark):
    ids = spark.createDataFrame([(2 ** 53,), (2 ** 53 + 1,), (None,)], "id long")
    assert distinct_counts(ids, ["id"]) == {"id": 2}


def test_a_copy_of_the_key_is_a_duplicate_column(spark):
    rows = spark.createDataFrame([(1, 5, 1), (2, 5, 2)], "SK_ID_CURR long, a long, copy long")
    assert find_duplicate_columns(rows) == [("copy", "SK_ID_CURR")]


def test_inventory_lists_stored_columns(spark, odd_dir, tmp_path):
    for table in ALL_TABLES:
        if table != "cohort_profiles":
            os.symlink(os.path.join(odd_dir, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    load(spark, odd_dir, "cohort_profiles").withColumn("note", F.lit("new")).write.parquet(
        str(tmp_path / "cohort_profiles.parquet"))
    rows = column_type_inventory(spark, str(tmp_path))
    assert rows.where("table_name = 'cohort_profiles' AND column_name = 'note'").count() == 1
