"""CSV extracts: header row, missing-value tokens, and per-column type inference.

Spark's own ``inferSchema`` turns dates into date columns and knows one null
token only, so columns are read as text, the missing-value tokens are nulled,
and one aggregation pass decides each column's type: whole numbers become
bigint, other numbers double, everything else stays text. A column with a whole
number beyond bigint stays text too, so no digit is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text read as a missing value (the common CSV/pandas spellings), plus the empty field.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
                  "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

# Blanks around values, line breaks and quotes inside them come back as written.
EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "quote": '"', "escape": '"'}

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv_extract(spark: SparkSession, path: str, missing=MISSING_TOKENS) -> DataFrame:
    """Read a headed CSV extract with missing-value tokens as NULL and inferred column types."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("nullValue", None).option("emptyValue", "").options(**EXACT).csv(path))
    nulled = raw.select(*[F.when(F.col(f"`{c}`").isin(*missing), F.lit(None).cast("string"))
                          .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    checks = []
    for c in nulled.columns:
        v = F.col(f"`{c}`")
        whole, fits = F.regexp_like(v, F.lit(_WHOLE)), v.try_cast("bigint").isNotNull()
        checks.append(F.bool_and(v.isNull() | whole & fits).alias(f"w{len(checks)}"))
        checks.append(F.bool_and(v.isNull() | F.regexp_like(v, F.lit(_NUMBER)) & (fits | ~whole)).alias(f"n{len(checks)}"))
    flags = nulled.agg(*checks).first()
    cols = []
    for i, c in enumerate(nulled.columns):
        whole, number = flags[2 * i], flags[2 * i + 1]
        v = F.col(f"`{c}`")
        if whole:
            v = v.try_cast("bigint")
        elif number:
            v = v.try_cast("double")
        cols.append(v.alias(c))
    return nulled.select(*cols)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a headed CSV extract: NULL as an empty field, dates as ``yyyy-MM-dd``."""
    (df.write.option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").option("emptyValue", "")
     .options(**{k: v for k, v in EXACT.items() if k != "multiLine"}).csv(path))
