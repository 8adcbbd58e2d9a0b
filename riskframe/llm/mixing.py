"""Mix overlapping sources to target weights with a minimum-cost flow.

Documents are first summed up by membership pattern, the set of sources they belong
to. Words then flow from patterns to sources: each pattern can give its words once at
no cost, and again at a cost that rises with every repetition, so that repeats are used
only where the quotas need them. The flow is solved on the patterns, whose number
depends on the sources and not on the documents.

Each pattern's share is then taken as whole documents: every document the full number
of times, and once more for those that come first in a seeded order, up to the word
where the share is used up. That order is cut by histograms, so no source is ever
sorted in one task.

Edge cases: a null text has no words; a null source is a source of its own; repeated
rows are separate documents with equal places in the order; sources without words get
nothing; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.texts import SPACED_WORD
from riskframe.plans.common import persist_result

#: Most times a document may be used, and the cost of each use.
REPEAT_COSTS = (0, 1)
#: Bits of a place in the seeded order, and bits by which each step narrows the search.
PLACE_BITS, STEP_BITS = 40, 10


def quotas(sizes: dict[str | None, int], weights: dict[str | None, float], share: float,
           most: float) -> dict[str | None, float]:
    """Split ``share`` of all words by weight; no source gets over ``most`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    left = share * sum(sizes.values())
    open_sources, result = set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > most * sizes[s]}
        if not full:
            return result | {s: left * weights[s] / total for s in open_sources}
        for s in full:
            result[s] = float(most * sizes[s])
        left -= sum(result[s] for s in full)
        open_sources -= full
    return result


@dataclass
class _Edge:
    to: int
    room: int
    cost: int
    back: int


class Flow:
    """Minimum-cost flow by cheapest augmenting paths, for graphs of patterns and sources."""

    def __init__(self, nodes: int):
        self.edges: list[list[_Edge]] = [[] for _ in range(nodes)]

    def connect(self, a: int, b: int, room: int, cost: int = 0) -> _Edge:
        edge = _Edge(b, room, cost, len(self.edges[b]))
        self.edges[b].append(_Edge(a, 0, -cost, len(self.edges[a])))
        self.edges[a].append(edge)
        return edge

    def _cheapest(self, start: int, end: int) -> list[_Edge]:
        cost, via = {start: 0}, {}
        waiting, queued = deque([start]), {start}
        while waiting:
            node = waiting.popleft()
            queued.discard(node)
            for edge in self.edges[node]:
                through = cost[node] + edge.cost
                if edge.room > 0 and through < cost.get(edge.to, float("inf")):
                    cost[edge.to], via[edge.to] = through, (node, edge)
                    if edge.to not in queued:
                        queued.add(edge.to)
                        waiting.append(edge.to)
        path = []
        while end in via:
            end, edge = via[end]
            path.append(edge)
        return path

    def run(self, start: int, end: int) -> None:
        while path := self._cheapest(start, end):
            amount = min(edge.room for edge in path)
            for edge in path:
                edge.room -= amount
                self.edges[edge.to][edge.back].room += amount


def route(patterns: list[tuple[tuple, int]], targets: dict, costs: tuple[int, ...] = REPEAT_COSTS
          ) -> list[int]:
    """Words that each (members, size) pattern gives, so that sources come to their targets."""
    names = list(targets)
    source_node = {s: 2 + len(patterns) + i for i, s in enumerate(names)}
    flow = Flow(2 + len(patterns) + len(names))
    uses = []
    for i, (members, size) in enumerate(patterns):
        uses.append([(flow.connect(0, 2 + i, size, cost), size) for cost in costs])
        for member in members:
            flow.connect(2 + i, source_node[member], size * len(costs))
    for s in names:
        flow.connect(source_node[s], 1, round(targets[s]))
    flow.run(0, 1)
    return [sum(size - edge.room for edge, size in edges) for edges in uses]


def word_total(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def with_place(docs: DataFrame, members: Column, seed: int) -> DataFrame:
    """Add each document's membership pattern and its place in the seeded order."""
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return docs.select("*", F.to_json(F.array_sort(F.array_distinct(members))).alias("_pattern"),
                       F.shiftrightunsigned(key, 64 - PLACE_BITS).alias("_place"))


def _places_to_fill(rows: DataFrame, rooms: dict[str, int]) -> dict[str, int]:
    """For each pattern the place before which its documents together hold ``room`` words.

    Each step sums the words of the open bin in finer bins and keeps the one in which the
    room ends, so the driver sees one row per pattern and step.
    """
    spark = rows.sparkSession
    edges = {p: (0, room) for p, room in rooms.items() if room > 0}
    for done in range(0, PLACE_BITS, STEP_BITS):
        if not edges:
            break
        at = spark.createDataFrame([(p, b, r) for p, (b, r) in edges.items()],
                                   "_pattern string, _bin long, _room long")
        inside = rows.join(F.broadcast(at), "_pattern").where(
            F.shiftright("_place", PLACE_BITS - done) == F.col("_bin"))
        sums = (inside.groupBy("_pattern", "_room",
                               F.shiftright("_place", PLACE_BITS - done - STEP_BITS).alias("_next"))
                .agg(F.sum("size").alias("_words")))
        before = F.sum("_words").over(Window.partitionBy("_pattern").orderBy("_next")) - F.col("_words")
        ends = (sums.withColumn("_before", before).where("_before < _room")
                .groupBy("_pattern").agg(F.max_by(F.struct(
                    "_next", (F.col("_room") - F.col("_before")).alias("_left"), "_words"), "_next")
                    .alias("e")).select("_pattern", "e.*").collect())
        edges = {r[0]: (r[1], r[2]) for r in ends}
        words = {r[0]: r[3] for r in ends}
    # The last bin holds about one document: it is taken if most of it fits.
    return {p: b + (2 * left >= words[p]) for p, (b, left) in edges.items()}


def plan_mix(rows: DataFrame, weights: Callable[[list], dict], share: float = 1.5,
             costs: tuple[int, ...] = REPEAT_COSTS) -> DataFrame:
    """How often to use the documents of each pattern: one row per pattern.

    ``rows`` has ``size`` and the columns of :func:`with_place`. ``weights`` gives the weight
    of each source. Columns: ``_pattern``, ``uses`` of every document, ``_until`` (documents
    at earlier places are used once more), and per member source its size and target.
    """
    found = [(p, tuple(json.loads(p)), int(n)) for p, n in
             rows.groupBy("_pattern").agg(F.sum("size")).orderBy("_pattern").collect()]
    sizes: dict = {}
    for _, members, size in found:
        for member in members:
            sizes[member] = sizes.get(member, 0) + size
    targets = quotas(sizes, weights(list(sizes)), share, len(costs))
    given = route([(members, size) for _, members, size in found], targets, costs)
    whole = {p: min(words // size, len(costs)) if size else 0
             for (p, _, size), words in zip(found, given)}
    until = _places_to_fill(rows, {p: words - whole[p] * size
                                   for (p, _, size), words in zip(found, given)})
    return rows.sparkSession.createDataFrame(
        [(p, whole[p], until.get(p, 0), [sizes[m] for m in members],
          [float(targets[m]) for m in members]) for p, members, _ in found],
        "_pattern string, _whole int, _until long, source_sizes array<long>, targets array<double>")


def apply_mix(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``uses``, the number of times each document is used.

    The plan has one row per pattern of sources and was made on the driver, so it is broadcast.
    """
    uses = F.col("_whole") + (F.col("_place") < F.col("_until")).cast("int")
    return (rows.join(F.broadcast(plan), "_pattern").withColumn("uses", uses)
            .drop("_pattern", "_place", "_whole", "_until"))


def mix_documents(docs: DataFrame, weights: Callable[[list], dict], seed: int = 1,
                  source_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
                  ) -> DataFrame:
    """The rows of ``docs`` that the mix uses, with ``uses`` and the words ``taken``."""
    rows = with_place(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                                  word_total(F.col(text_col)).alias("size")),
                      F.array(F.col(f"row.{source_col}")), seed)
    sizes = persist_result(docs.sparkSession, rows.drop("row", "doc_id"), "mix-sizes")
    mixed = apply_mix(rows, plan_mix(sizes, weights)).where("uses > 0")
    row = F.col("row").withField("uses", F.col("uses")).withField("taken", F.col("uses") * F.col("size"))
    return mixed.select(row.alias("row")).select("row.*")
