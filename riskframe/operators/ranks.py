"""Exact order statistics without sending a whole group to one task.

Exact quantiles, quantile bin edges and dense numbering all need the global
rank of a value inside its group. A window partitioned by the group would put
every value of a column into one task, so instead:

1. reduce rows to ``(group, value, cnt)`` (map-side combined),
2. range-partition by ``(group, value)``; each partition holds a contiguous run
   of values of a bounded size, even when one group holds most rows,
3. take running counts inside each partition,
4. add the count of everything in earlier partitions of the same group, from a
   small ``partitions x groups`` table.

The result gives each distinct value the number of rows before it in its group;
the value at any rank is then found with one more grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import shared_root, shuffle_partitions
from riskframe.sources.tables import q


def value_counts(df: DataFrame, group_cols: list[str], value_col: str,
                 sums: dict[str, str] | None = None) -> DataFrame:
    """(group..., value, cnt[, sums...]) over non-null values."""
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for alias, col in (sums or {}).items():
        aggs.append(F.sum(q(col)).alias(alias))
    return (df.where(q(value_col).isNotNull())
            .groupBy(*[q(g) for g in group_cols], q(value_col)).agg(*aggs))


def with_rank_offsets(counts: DataFrame, group_cols: list[str], value_col: str,
                      count_col: str = "cnt", partitions: int | None = None) -> DataFrame:
    """Add ``before`` = total ``count_col`` of smaller values in the same group.

    ``counts`` must hold one row per (group, value). The offset table has one
    row per range partition and group, so it is bounded by partitions x groups
    and is broadcast.
    """
    n_parts = partitions or shuffle_partitions(counts.sparkSession)
    gcols = [q(g) for g in group_cols]
    ranged = (counts.repartitionByRange(n_parts, *gcols, q(value_col))
              .withColumn("_pid", F.spark_partition_id()))
    # Written once: partitions and offsets below must come from the same range boundaries, and
    # two plans would each sample their own.
    shared_root(counts.sparkSession)
    ranged = ranged.checkpoint()
    local = Window.partitionBy("_pid", *gcols).orderBy(q(value_col))
    whole = Window.partitionBy("_pid", *gcols)
    ranged = (ranged
              .withColumn("_local_before",
                          F.coalesce(F.sum(q(count_col)).over(
                              local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_part_total", F.sum(q(count_col)).over(whole)))
    totals = ranged.groupBy("_pid", *gcols).agg(F.max("_part_total").alias("_part_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_part_total").over(
            Window.partitionBy(*gcols).orderBy("_pid")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_part_total")
    joined = ranged.join(F.broadcast(offsets), on=["_pid", *group_cols], how="inner")
    return (joined.withColumn("before", (F.col("_offset") + F.col("_local_before")).cast("long"))
            .drop("_pid", "_local_before", "_part_total", "_offset"))


def values_at_ranks(ranked: DataFrame, targets: DataFrame, group_cols: list[str],
                    value_col: str, rank_col: str = "rank", count_col: str = "cnt") -> DataFrame:
    """For each target (group, rank), the value whose rows cover that rank.

    ``targets`` is small (a few ranks per group) and is broadcast; each ranked
    row emits only the targets it covers, so output size equals the targets'.
    """
    tgt = targets.groupBy(*[q(g) for g in group_cols]).agg(
        F.array_sort(F.collect_set(q(rank_col))).alias("_ranks"))
    hit = ranked.join(F.broadcast(tgt), on=group_cols, how="inner").select(
        *[q(g) for g in group_cols], q(value_col),
        F.explode(F.filter("_ranks", lambda r: (r >= F.col("before")) &
                           (r < F.col("before") + q(count_col)))).alias(rank_col))
    return hit


def exact_quantiles(long_df: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """Linear-interpolated quantiles at position (n−1)·p of the sorted non-null values.

    Returns (group..., n, one column per entry of ``probs``). Groups with no
    non-null value are absent.
    """
    counts = value_counts(long_df, group_cols, value_col)
    sizes = counts.groupBy(*[q(g) for g in group_cols]).agg(F.sum("cnt").alias("n"))
    ranked = with_rank_offsets(counts, group_cols, value_col)
    pos_cols = []
    for name, p in probs.items():
        pos_cols.append(((F.col("n") - 1) * F.lit(float(p))).alias(f"_pos_{name}"))
    positions = sizes.select(*[q(g) for g in group_cols], "n", *pos_cols)
    rank_rows = []
    for name in probs:
        for fn in (F.floor, F.ceil):
            rank_rows.append(positions.select(*[q(g) for g in group_cols],
                                              fn(F.col(f"_pos_{name}")).cast("long").alias("rank")))
    targets = rank_rows[0]
    for extra in rank_rows[1:]:
        targets = targets.unionByName(extra)
    picked = values_at_ranks(ranked, targets.distinct(), group_cols, value_col)
    out = positions.join(picked.groupBy(*[q(g) for g in group_cols]).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", q(value_col)))).alias("_at")),
        on=group_cols, how="left")
    result = [*[q(g) for g in group_cols], "n"]
    for name in probs:
        pos = F.col(f"_pos_{name}")
        lo = F.element_at("_at", F.floor(pos).cast("long"))
        hi = F.element_at("_at", F.ceil(pos).cast("long"))
        result.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return out.select(*result)


def quantile_edges(counts: DataFrame, sizes: DataFrame, group_cols: list[str], value_col: str,
                   bins: list[int]) -> DataFrame:
    """Bin edges for every bin count in ``bins``: edge i is the value at rank ⌊(N−1)·i/n⌋.

    ``counts`` is (group, value, cnt, ...), ``sizes`` is (group, n). Returns
    (group..., n_bins, edges array<double> of length n_bins + 1).
    """
    gcols = [q(g) for g in group_cols]
    cand = sizes.select(*gcols, "n", F.explode(F.array(*[F.lit(b) for b in bins])).alias("n_bins"))
    cand = cand.select(*gcols, "n", "n_bins",
                       F.posexplode(F.sequence(F.lit(0), F.col("n_bins"))).alias("i", "_i"))
    cand = cand.withColumn("rank", F.floor((F.col("n") - 1) * F.col("i") / F.col("n_bins"))
                           .cast("long"))
    ranked = with_rank_offsets(counts.select(*gcols, q(value_col), "cnt"), group_cols, value_col)
    picked = values_at_ranks(ranked, cand.select(*gcols, "rank").distinct(), group_cols, value_col)
    edges = cand.join(picked, on=[*group_cols, "rank"], how="left")
    return edges.groupBy(*gcols, "n_bins").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", q(value_col).cast("double")
                                                          .alias("v")))),
                    lambda s: s["v"]).alias("edges"))


def dense_numbering(df: DataFrame, order_col: str, out_col: str = "row_id") -> DataFrame:
    """Zero-based dense number of each row by ``order_col`` (unique, non-null), no global window."""
    counts = df.select(q(order_col)).withColumn("_g", F.lit(0)).withColumn("cnt", F.lit(1))
    ranked = with_rank_offsets(counts, ["_g"], order_col)
    return ranked.select(q(order_col), F.col("before").alias(out_col))
