"""Typed loading of the raw input tables.

Each table lives at ``<source_dir>/<name>.parquet``.  Loading checks the
declared schema: a missing column or a column of another type fails the load
instead of producing silently wrong answers further down.  Only the declared
columns are selected, so Parquet column pruning applies from the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, F64, TS = T.LongType(), T.StringType(), T.DateType(), T.DoubleType(), T.TimestampNTZType()

# Load times are wall-clock timestamps without a zone; zoned timestamps are accepted and
# converted, since both order the same way within one source.
_COMPATIBLE = {T.TimestampNTZType(): (T.TimestampType(),)}

SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "flavor_lines": [
        ("line_id", L), ("invoice_no", S), ("store_id", L), ("product_id", L),
        ("sale_date", D), ("quantity", F64), ("unit_price", F64), ("channel", S),
        ("loaded_at", TS),
    ],
    "flavors": [
        ("product_id", L), ("product_name", S), ("category", S), ("product_code", S),
        ("list_price", F64), ("discontinued_on", D),
    ],
    "outlets": [
        ("store_id", L), ("outlet_name", S), ("zip", S), ("state", S), ("account_type", S),
        ("account_start", D), ("tobacco_purchases", F64), ("updated_at", TS),
    ],
    "outlet_months": [
        ("store_id", L), ("period", D), ("start_date", D), ("machines", L), ("has_data", S),
        ("program", S), ("cpm", F64), ("reported_at", TS),
    ],
    "zip_stats": [("zip", S), ("area_name", S), ("variable", S), ("value", F64)],
    "stat_variables": [("variable", S), ("label", S), ("concept", S)],
    "zip_indicators": [("zip", S), ("income", F64)] + [
        (c, L) for c in (
            "edu_total", "edu_high_school", "edu_college", "edu_graduate",
            "hh_total", "hh_married", "hh_single_parent", "hh_alone",
            "work_total", "work_employed", "benefit_total", "benefit_recipients",
            "cars_total", "cars_none", "cars_one", "cars_two", "cars_three_plus",
        )
    ],
    "basket_text": [("row_id", L), ("batch", S), ("line", S)],
}


class SchemaMismatch(ValueError):
    """Raised when an input table lacks a declared column or has it with another type."""


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail on missing or retyped columns; return the declared columns in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col, typ in SCHEMAS[name]:
        if col not in actual:
            problems.append(f"missing column {col}")
        elif actual[col] != typ and actual[col] not in _COMPATIBLE.get(typ, ()):
            problems.append(f"column {col} is {actual[col].simpleString()}, expected {typ.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(c).cast(t) if actual[c] != t else F.col(c) for c, t in SCHEMAS[name]])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table and check it against its declared schema."""
    return check_schema(spark.read.parquet(table_path(source_dir, name)), name)


class Tables:
    """Lazy accessor for the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
