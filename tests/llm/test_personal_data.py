"""Personal data by form against plain regular expressions, and by context. All data is made up."""

import re

import pytest
from pyspark.sql import functions as F

from riskframe.llm.personal_data import KINDS, find_personal_data

SCHEMA = "doc_id long, text string, row string, unit string, spans string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x // 10 + x % 10 for x in doubled) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else True,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def formed(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), i, m.end()) for i, (kind, form) in enumerate(PLAIN.items())
                  for m in re.finditer(form, text or "") if valid(kind, m[0]))


def places(spark, texts):
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)
    return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_personal_data(docs).collect()}


def test_forms_equal_plain_expressions(spark):
    texts = [
        "ann@a.example_bob@b.example.org, a@b@c.d x.@-.-", "@@ é😀é jo@x.y.", None, "", "+",
        "1.2.3.4.5.6.7.8 300.1.1.1 1.1.1.256 0001.002.03.4", "+1 (509) 555-6973 190.137.223.204 +12345678901",
        "4111 1111 1111 1111 4111-1111-1111-1111-1 4111111111111112", "+1 (2) ---- +4420\n79460000",
        "a.b@c.d " * 3000,
    ]
    assert places(spark, texts + texts[:2]) == {i: formed(t) for i, t in enumerate(texts + texts[:2])}


def test_long_runs_take_linear_time(spark):
    assert places(spark, ["a" * 300_000, "1" * 300_000, "1-" * 100_000, "+1" + " " * 100_000]) == {
        i: [] for i in range(4)}


def test_long_runs_of_addresses_take_linear_time(spark):
    assert places(spark, ["1." * 300_000]) == {0: [(8 * i, 1, 8 * i + 7) for i in range(75_000)]}


@pytest.mark.parametrize("repeats", [1, 40])
def test_identifiers_are_found_by_their_context(spark, repeats):
    seeds = [f"contact user{i}@mail.example today" for i in range(6)]
    noise = [f"release 2024{i:04} shipped" for i in range(6)]
    hidden = "please contact 55-AB-771204 today or later" if repeats == 1 else "contact 771204771204 today"
    found = places(spark, seeds + noise + [hidden] * repeats + ["see 771204771204", "771204"])
    at = hidden.index("contact ") + 8
    extra = (at, KINDS.index("identifier"), hidden.index(" today"))
    assert all(found[12 + i] == [extra] for i in range(repeats))
    assert all(found[i] == formed(s) for i, s in enumerate(seeds + noise))
    # Once known, an identifier is found in any place.
    assert [len(found[12 + repeats + i]) for i in range(2)] == [int(repeats > 1), 0]


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_personal_data(docs.withColumn("kind", F.lit(1))).isEmpty()
