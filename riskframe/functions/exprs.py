"""Column expressions used across jobs. All run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.sources.tables import q

# Placeholder the source system stores in DAYS_EMPLOYED for "not employed".
EMPLOYMENT_PLACEHOLDER = 365243

# Yes/no flags of the application tables and the text that maps to 1 and 0.
YES_NO_FLAGS = {
    "FLAG_OWN_CAR": ("Y", "N"),
    "FLAG_OWN_REALTY": ("Y", "N"),
    "EMERGENCYSTATE_MODE": ("Yes", "No"),
}

# Day-offset columns turned into positive day counts.
DAY_COLUMNS = ["DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH",
               "DAYS_LAST_PHONE_CHANGE"]

# Refusal reasons, checked in this order: the first column whose value is <= 0.
REASON_COLUMNS = ["FLAG_DOCUMENT_3", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def map_values(c: Column, mapping: dict) -> Column:
    """Exact-match mapping; any unmapped value, NULL included, gives NULL."""
    out = None
    for key, value in mapping.items():
        out = (F.when(c == F.lit(key), F.lit(value)) if out is None
               else out.when(c == F.lit(key), F.lit(value)))
    return out


def yes_no(c: Column, yes: str, no: str) -> Column:
    return map_values(c, {yes: 1, no: 0}).cast("int")


def null_sentinel(c: Column, value=EMPLOYMENT_PLACEHOLDER) -> Column:
    """Turn a placeholder value into NULL, keeping the column type."""
    return F.when(c == F.lit(value), F.lit(None)).otherwise(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def application_ratios(days_employed: Column | None = None) -> dict[str, Column]:
    """The four derived application columns, from the cleared DAYS_EMPLOYED."""
    emp = days_employed if days_employed is not None else null_sentinel(q("DAYS_EMPLOYED"))
    income, credit = q("AMT_INCOME_TOTAL"), q("AMT_CREDIT")
    return {
        "Credit_flag": F.coalesce(income > credit, F.lit(False)),
        "Percent_Days_employed": F.lit(100.0) * safe_ratio(emp, q("DAYS_BIRTH")),
        "Annuity_as_percent_income": F.lit(100.0) * safe_ratio(q("AMT_ANNUITY"), income),
        "Credit_as_percent_income": F.lit(100.0) * safe_ratio(credit, income),
    }


def replace_inf(c: Column, value: float = 0.0) -> Column:
    """Map +-infinity to a constant; NULL stays NULL."""
    return F.when(F.abs(c) == F.lit(float("inf")), F.lit(value)).otherwise(c)


def age_at(birth_date: Column, as_of: str) -> tuple[Column, Column]:
    """(age in days, age in years as a plain calendar-year difference) at a fixed date."""
    ref = F.to_date(F.lit(as_of))
    return F.datediff(ref, birth_date), F.year(ref) - F.year(birth_date)


def uniform(salt: str, key: Column) -> Column:
    """A reproducible number in [0, 1) drawn from a salt and a key.

    The first eight hex digits of md5(salt || ':' || key) divided by 2^32. It
    depends only on the key, so it survives repartitioning, file order and
    retries, and other engines can repeat it.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def standin_probability(ext_source_2: Column | None = None) -> Column:
    """Default probability of the fixed stand-in scorer: 1/(1 + exp(0.9 + 4·x))."""
    x = ext_source_2 if ext_source_2 is not None else q("EXT_SOURCE_2")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(0.9) + F.lit(4.0) * x))


def standin_prediction(threshold: float = 0.15) -> Column:
    p = standin_probability()
    return F.when(p > F.lit(threshold), F.lit(1)).when(p.isNotNull(), F.lit(0)).cast("int")


def decision(prediction: Column, refuse_class: int = 1) -> Column:
    """'refuse' for the refused class, 'grant' for the other, NULL for NULL."""
    return (F.when(prediction.isNull(), F.lit(None).cast("string"))
            .when(prediction == F.lit(refuse_class), F.lit("refuse"))
            .otherwise(F.lit("grant")))


def reason_code(columns: list[str] | None = None) -> Column:
    """Name of the first column whose value is <= 0 (NULL never matches), else 'other'."""
    out = None
    for name in columns or REASON_COLUMNS:
        cond = q(name) <= F.lit(0)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("other"))


def valid_request_path() -> Column:
    """True when path is exactly '/predict/' followed by ASCII digits and nothing else."""
    return F.coalesce(q("path").rlike(r"^/predict/[0-9]+\z"), F.lit(False))


def request_id_value() -> Column:
    """Applicant id named by a valid request path; NULL when invalid or out of range."""
    digits = F.regexp_extract(q("path"), r"^/predict/([0-9]+)\z", 1)
    return F.when(valid_request_path(), digits.try_cast("bigint"))
