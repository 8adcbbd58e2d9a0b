"""Personal data: addresses and numbers with a fixed form, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and telephone numbers are found by their form.
They are the seeds of a search for identifiers without a known form: the words beside a seed
make patterns, and other runs with at least ``MIN_DIGITS`` digits that stand in the same patterns
are possible identifiers. Patterns and identifiers then score each other in ``ROUNDS`` rounds. A
pattern scores the share of the different strings in it that are known or believed to be
personal data, if it holds ``MIN_SEEDS`` seeds; a string is believed as much as its patterns score
on average. Strings believed by ``CONFIDENCE`` or more are identifiers wherever they occur.

Only built-in functions are used. Regular expressions start at the first character of a run
only, so long runs take linear time.

Edge cases: a null text is empty; repeated rows get equal results; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.plans.common import persist_result

MIN_DIGITS = 6
MIN_SEEDS = 3
ROUNDS = 3
CONFIDENCE = 0.5
#: Parts that the strings of one pattern, or the places of one string, are dealt into.
SALTS = 16

_LOCAL = "A-Za-z0-9._%+-"
#: Forms by kind. A search may go on where the last match ended (``\\G``).
FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FOUND = "identifier"
KINDS = [*FORMS, FOUND]

_RUN = rf"(?<![{_LOCAL}@])(?=(?:[A-Za-z._%+@-]*+[0-9]){{{MIN_DIGITS}}})[{_LOCAL}@]++"
# Here a search may also go on after a number, so a name before the @ has at most 64 characters there,
# as addresses do. Otherwise each number of a long run would read the rest of it.
_EMAIL_UNIT = FORMS["email"].replace(rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++",
                                     rf"(?:(?<![{_LOCAL}])[{_LOCAL}]++|\G[{_LOCAL}]{{1,64}}+)")
_UNIT = "|".join([_EMAIL_UNIT, FORMS["ip"], r"[0-9](?:[\x20-]?[0-9]){13,}+", FORMS["phone"], _RUN])
#: A text without any of these holds nothing to look for.
_HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][ -]?[0-9]", "phone": "[+][0-9]"}


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, "[.]"), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _all(text: Column, form: str) -> Column:
    return F.regexp_extract_all(text, F.lit(form), F.lit(0))


def _known(value: Column) -> Column:
    """Whether a string holds personal data of a known form."""
    result = F.lit(False)
    for kind, form in FORMS.items():
        result = result | F.exists(_all(value, form), lambda m: _valid(kind, m))
    return result


def _places(text: Column, form: str, hint: str, fields) -> Column:
    """An array with the gap before each match, its length and ``fields(match, before, after)``."""
    def places(found: Column) -> Column:
        pieces = F.split(text, form, -1)
        # Arrays of one, so that the texts are searched once for all fields.
        return F.flatten(F.transform(F.array(F.struct(found.alias("found"), pieces.alias("pieces"))), lambda a: F.transform(
            a["found"], lambda m, i: F.struct(F.length(F.get(a["pieces"], i)).alias("gap"), F.length(m).alias("size"),
                                              *fields(m, F.get(a["pieces"], i), F.get(a["pieces"], i + 1))))))

    return F.when(F.rlike(text, F.lit(hint)), places(_all(text, form)))


def _beside(before: Column, after: Column) -> tuple[Column, Column]:
    """The last word before a match and the first one after it, if they are near."""
    return (F.lower(F.regexp_extract(F.right(before, F.lit(40)), r"(\p{L}+)\P{L}*$", 1)),
            F.lower(F.regexp_extract(F.left(after, F.lit(40)), r"^\P{L}*(\p{L}+)", 1)))


def _unit_fields(match: Column, before: Column, after: Column) -> list[Column]:
    left, right = _beside(before, after)
    return [F.md5(F.lower(match)).alias("value"), _known(match).alias("known"), left.alias("left"),
            right.alias("right")]


def _located(found: DataFrame, column: str) -> DataFrame:
    """One row per match of an array of places, with its ``start`` and ``end`` in the text."""
    rows = found.select("row", F.posexplode(column).alias("at", "m")).select("row", "at", "m.*")
    so_far = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    return rows.withColumn("start", F.col("end") - F.col("size")).drop("at", "gap", "size")


def _spread_join(rows: DataFrame, small: DataFrame, key: str, by: str) -> DataFrame:
    """Inner join with a table of one row per ``key``; rows of one key are dealt out over ``by``."""
    return (rows.withColumn("salt", F.pmod(F.xxhash64(by), F.lit(SALTS)))
            .join(small.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>"))),
                  [key, "salt"]).drop("salt"))


def believed_identifiers(units: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                         confidence: float = CONFIDENCE) -> DataFrame:
    """(value) of the strings without a known form whose context marks them as personal data.

    ``units`` has one row per occurrence: value, known, left, right.
    """
    spark = units.sparkSession
    sides = F.filter(F.array(F.when(F.col("left") != "", F.concat("left", F.lit(" _"))),
                             F.when(F.col("right") != "", F.concat(F.lit("_ "), "right"))), lambda p: p.isNotNull())
    edges = persist_result(spark, units.select("value", "known", F.explode(sides).alias("pattern")).distinct(),
                           "patterns")
    # Only patterns with seeds and other strings matter.
    patterns = persist_result(spark, edges.groupBy("pattern").agg(
        F.count_if("known").alias("seeds"), F.count(F.lit(1)).alias("values"))
        .where((F.col("seeds") >= min_seeds) & (F.col("values") > F.col("seeds"))), "pattern-seeds")
    open_edges = edges.where("not known").select("pattern", "value")
    degree = open_edges.groupBy("value").agg(F.count(F.lit(1)).alias("patterns"))
    edges = persist_result(spark, _spread_join(open_edges, patterns.select("pattern"), "pattern", "value"), "edges")
    beliefs = None
    for _ in range(rounds):
        scores = patterns.withColumn("score", F.col("seeds") / F.col("values"))
        if beliefs is not None:
            gained = (_spread_join(edges, beliefs.select("value", "belief"), "value", "pattern")
                      .groupBy("pattern").agg(F.sum("belief").alias("gained")))
            scores = patterns.join(gained, "pattern", "left").withColumn(
                "score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("values"))
        sums = (_spread_join(edges, scores.select("pattern", "score"), "pattern", "value")
                .groupBy("value").agg(F.sum("score").alias("score")))
        beliefs = persist_result(spark, sums.join(degree, "value").select(
            "value", F.round(F.col("score") / F.col("patterns"), 9).alias("belief")), "beliefs")
    return beliefs.where(F.col("belief") >= confidence).select("value")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans), one row per document: all places as (start, kind, end), in order.

    ``kind`` is a position in ``KINDS``; places count characters and exclude the end.
    """
    spark = docs.sparkSession
    text = F.col("text")
    places = [_places(text, form, _HINTS[kind], lambda m, *_, kind=kind: [_valid(kind, m).alias("valid")])
              .alias(kind) for kind, form in FORMS.items()]
    units = _places(text, _UNIT, "[@0-9]", _unit_fields).alias("unit")
    # Written once, without the texts, so that the number of a row stays the same.
    rows = persist_result(spark, docs.select(F.col(id_col).alias("doc_id"),
                                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                          .select(F.monotonically_increasing_id().alias("row"), "doc_id", *places, units), "places")

    spans = None
    for i, kind in enumerate(FORMS):
        found = _located(rows, kind).where("valid").select("row", "start", F.lit(i).alias("kind"), "end")
        spans = found if spans is None else spans.unionByName(found)
    units = persist_result(spark, _located(rows, "unit"), "units")
    more = _spread_join(units.where("not known"), believed_identifiers(units), "value", "row")
    spans = spans.unionByName(more.select("row", "start", F.lit(len(FORMS)).alias("kind"), "end"))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    return rows.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
