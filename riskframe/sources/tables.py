"""Declared schemas of the credit tables and loading with NaN normalisation.

Every table is read with its declared schema, never an inferred one, so a
change upstream fails at read time instead of shifting columns silently.
Floating NaN is turned into SQL NULL at ingest: Spark orders NaN above every
number and treats it as a value, which would corrupt means, comparisons and
null counts downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_APPLICATION_COLUMNS = """
SK_ID_CURR BIGINT, {target}NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, FLAG_OWN_CAR STRING,
FLAG_OWN_REALTY STRING, CNT_CHILDREN BIGINT, AMT_INCOME_TOTAL DOUBLE, AMT_CREDIT DOUBLE,
AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING, NAME_INCOME_TYPE STRING,
NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, NAME_HOUSING_TYPE STRING,
REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH BIGINT, DAYS_EMPLOYED BIGINT,
DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH DOUBLE, OWN_CAR_AGE DOUBLE, FLAG_MOBIL INT,
FLAG_EMP_PHONE INT, FLAG_WORK_PHONE INT, FLAG_PHONE INT, FLAG_EMAIL INT, OCCUPATION_TYPE STRING,
CNT_FAM_MEMBERS DOUBLE, REGION_RATING_CLIENT BIGINT, WEEKDAY_APPR_PROCESS_START STRING,
HOUR_APPR_PROCESS_START BIGINT, REG_CITY_NOT_WORK_CITY INT, ORGANIZATION_TYPE STRING,
EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, APARTMENTS_AVG DOUBLE,
BASEMENTAREA_AVG DOUBLE, YEARS_BUILD_AVG DOUBLE, LIVINGAREA_AVG DOUBLE, APARTMENTS_MODE DOUBLE,
LIVINGAREA_MODE DOUBLE, APARTMENTS_MEDI DOUBLE, LIVINGAREA_MEDI DOUBLE, TOTALAREA_MODE DOUBLE,
FONDKAPREMONT_MODE STRING, HOUSETYPE_MODE STRING, WALLSMATERIAL_MODE STRING,
EMERGENCYSTATE_MODE STRING, OBS_30_CNT_SOCIAL_CIRCLE DOUBLE, DEF_30_CNT_SOCIAL_CIRCLE DOUBLE,
DAYS_LAST_PHONE_CHANGE DOUBLE, FLAG_DOCUMENT_2 INT, FLAG_DOCUMENT_3 INT, FLAG_DOCUMENT_5 INT,
FLAG_DOCUMENT_6 INT, FLAG_DOCUMENT_8 INT, AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE
"""

# Declared schemas, as DDL, of the tables the library reads.
SCHEMAS: dict[str, str] = {
    "application_train": _APPLICATION_COLUMNS.format(target="TARGET INT, "),
    "application_test": _APPLICATION_COLUMNS.format(target=""),
    "bureau": """
        SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING,
        DAYS_CREDIT BIGINT, CREDIT_DAY_OVERDUE BIGINT, DAYS_CREDIT_ENDDATE DOUBLE,
        DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG BIGINT,
        AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE,
        AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE BIGINT,
        AMT_ANNUITY DOUBLE""",
    "bureau_balance": "SK_ID_BUREAU BIGINT, MONTHS_BALANCE BIGINT, STATUS STRING",
    "previous_application": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE,
        AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE,
        WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START BIGINT,
        FLAG_LAST_APPL_PER_CONTRACT STRING, NFLAG_LAST_APPL_IN_DAY BIGINT, RATE_DOWN_PAYMENT DOUBLE,
        NAME_CASH_LOAN_PURPOSE STRING, NAME_CONTRACT_STATUS STRING, DAYS_DECISION BIGINT,
        NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, NAME_CLIENT_TYPE STRING,
        NAME_GOODS_CATEGORY STRING, NAME_PORTFOLIO STRING, CHANNEL_TYPE STRING,
        SELLERPLACE_AREA BIGINT, CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING,
        PRODUCT_COMBINATION STRING, DAYS_FIRST_DUE DOUBLE, DAYS_LAST_DUE DOUBLE,
        DAYS_TERMINATION DOUBLE, NFLAG_INSURED_ON_APPROVAL DOUBLE""",
    "pos_cash_balance": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, CNT_INSTALMENT DOUBLE,
        CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT, SK_DPD_DEF BIGINT""",
    "installments_payments": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE,
        NUM_INSTALMENT_NUMBER BIGINT, DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE,
        AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE""",
    "credit_card_balance": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, AMT_BALANCE DOUBLE,
        AMT_CREDIT_LIMIT_ACTUAL DOUBLE, AMT_DRAWINGS_ATM_CURRENT DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE,
        AMT_DRAWINGS_POS_CURRENT DOUBLE, AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE,
        AMT_PAYMENT_TOTAL_CURRENT DOUBLE, AMT_RECEIVABLE_PRINCIPAL DOUBLE,
        AMT_TOTAL_RECEIVABLE DOUBLE, CNT_DRAWINGS_ATM_CURRENT DOUBLE, CNT_DRAWINGS_CURRENT BIGINT,
        CNT_INSTALMENT_MATURE_CUM DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT,
        SK_DPD_DEF BIGINT""",
    "score_requests": """
        request_id BIGINT, path STRING, requested_at TIMESTAMP, received_at TIMESTAMP,
        source STRING""",
    "shap_values": """
        ID BIGINT, CODE_GENDER_M DOUBLE, DAYS_BIRTH DOUBLE, OWN_CAR_AGE DOUBLE,
        BUREAU_CREDIT_ACTIVE_Closed DOUBLE, AMT_GOODS_PRICE DOUBLE, FLAG_DOCUMENT_3 DOUBLE,
        EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, AMT_CREDIT DOUBLE,
        AMT_ANNUITY DOUBLE, DAYS_EMPLOYED DOUBLE""",
    "cohort_profiles": """
        profile_id BIGINT, CODE_GENDER STRING, OWN_CAR_AGE DOUBLE, MAX_AGE_DAYS BIGINT,
        CLOSED_SHARE DOUBLE""",
}

# The five one-to-many history tables and the prefix of their rolled-up features.
HISTORY_PREFIXES: dict[str, str] = {
    "bureau": "BUREAU_",
    "previous_application": "PREV_",
    "pos_cash_balance": "POS_",
    "installments_payments": "INSTA_",
    "credit_card_balance": "CREDIT_",
}

# The ten data tables (the fixed cohort profile list excluded).
DATA_TABLES = [
    "application_train", "application_test", "bureau", "previous_application",
    "pos_cash_balance", "installments_payments", "credit_card_balance", "bureau_balance",
    "score_requests", "shap_values",
]

ALL_TABLES = DATA_TABLES + ["cohort_profiles"]

KEY = "SK_ID_CURR"
LABEL = "TARGET"


_DDL_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
              "STRING": T.StringType(), "TIMESTAMP": T.TimestampType(),
              "BOOLEAN": T.BooleanType()}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a table (flat ``name TYPE`` lists, no session needed)."""
    fields = []
    for part in SCHEMAS[name].split(","):
        col, typ = part.split()
        fields.append(T.StructField(col, _DDL_TYPES[typ.upper()], True))
    return T.StructType(fields)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def kind_of(dtype: T.DataType) -> str:
    """numeric, string or other: the split that drives encoding and rollups."""
    if is_numeric(dtype):
        return "numeric"
    if is_string(dtype):
        return "string"
    return "other"


_SIMPLE_NAMES = {
    T.LongType: "long", T.IntegerType: "int", T.ShortType: "short", T.ByteType: "byte",
    T.DoubleType: "double", T.FloatType: "float", T.StringType: "string",
    T.BooleanType: "boolean", T.TimestampType: "timestamp", T.TimestampNTZType: "timestamp_ntz",
    T.DateType: "date", T.BinaryType: "binary",
}


def type_name(dtype: T.DataType) -> str:
    """Spark's short type name: long, int, double, string, timestamp, ..."""
    return _SIMPLE_NAMES.get(type(dtype), dtype.simpleString())


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def normalise_nan(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every double or float column."""
    exprs = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if is_floating(field.dataType):
            col = nan_to_null(col).cast(field.dataType)
        exprs.append(col.alias(field.name))
    return df.select(*exprs)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, NaN left as stored."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema and NaN turned into NULL."""
    return normalise_nan(read_raw(spark, data_dir, name))


BROKEN_LINE = "broken_line"


def read_csv(spark: SparkSession, path: str, name: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV export of table ``name`` with its declared types, plus ``broken_line``.

    Columns are found by the names in the header, which all files of a folder share. Further
    columns are dropped, such as the unnamed row index that some exports start with. A line with
    too few or too many values, or with a value of the wrong type, comes with its text in
    ``broken_line``, which is NULL otherwise. NaN becomes NULL.
    """
    reader = (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
              .option("columnPruning", False))
    header = reader.csv(path).columns
    declared = {field.name: field.dataType for field in schema_of(name)}
    missing = [column for column in declared if column not in header]
    if missing:
        raise ValueError(f"{path} lacks columns of {name}: {', '.join(missing)}")
    fields = [T.StructField(column, declared.get(column, T.StringType())) for column in header]
    rows = (reader.option("columnNameOfCorruptRecord", BROKEN_LINE)
            .schema(T.StructType([*fields, T.StructField(BROKEN_LINE, T.StringType())])).csv(path))
    return normalise_nan(rows.select(*declared, BROKEN_LINE))


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """application_train ∪ application_test with an ``is_train`` flag.

    Test rows get a NULL TARGET; columns are matched by name.
    """
    train = load(spark, data_dir, "application_train").withColumn("is_train", F.lit(True))
    test = (load(spark, data_dir, "application_test")
            .withColumn(LABEL, F.lit(None).cast("int"))
            .withColumn("is_train", F.lit(False)))
    return train.unionByName(test)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType) and f.name not in exclude]


def q(name: str) -> Column:
    """Column reference that tolerates spaces, dots and slashes in the name."""
    return F.col("`" + name.replace("`", "``") + "`")
