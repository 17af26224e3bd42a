"""Declared schemas of the raw fleet tables and readers that enforce them.

Tables are read from Parquet (the default) or headered CSV. Parquet footers are
checked against the declared schema before any data is read, so a producer that
changes a column type fails the job at once instead of corrupting features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("machineID", T.LongType()),
        T.StructField("volt", T.DoubleType()),
        T.StructField("rotate", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("vibration", T.DoubleType()),
    ]
)
ERRORS_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("machineID", T.LongType()),
        T.StructField("errorID", T.StringType()),
    ]
)
MAINT_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("machineID", T.LongType()),
        T.StructField("comp", T.StringType()),
    ]
)
FAILURES_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("machineID", T.LongType()),
        T.StructField("failure", T.StringType()),
    ]
)
MACHINES_SCHEMA = T.StructType(
    [
        T.StructField("machineID", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)
PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("machineID", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("predicted_failure", T.StringType()),
        T.StructField("proba_none", T.DoubleType()),
        T.StructField("proba_comp1", T.DoubleType()),
        T.StructField("proba_comp2", T.DoubleType()),
        T.StructField("proba_comp3", T.DoubleType()),
        T.StructField("proba_comp4", T.DoubleType()),
    ]
)
SCORING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "telemetry": TELEMETRY_SCHEMA,
    "errors": ERRORS_SCHEMA,
    "maint": MAINT_SCHEMA,
    "failures": FAILURES_SCHEMA,
    "machines": MACHINES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
}

RAW_TABLES = ("telemetry", "errors", "maint", "failures", "machines")

# CSV options shared by every reader and writer of this library: ISO-like
# timestamps with microseconds, so written files read back to the same values.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


class SchemaMismatch(ValueError):
    """A table's stored schema differs from the declared one."""


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{table}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{table}: column {f.name} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads one table with its declared schema, failing on a mismatch."""
    declared = schema or SCHEMAS[table]
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_schema(df.schema, declared, table)
        return df.select(*[f.name for f in declared.fields])
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).schema(declared).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def load_tables(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = RAW_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Reads ``<data_dir>/<table>.<fmt>`` for each table name."""
    return {t: read_table(spark, table_path(data_dir, t, fmt), t, fmt) for t in tables}
