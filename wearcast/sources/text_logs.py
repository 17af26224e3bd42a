"""Event logs that sites export as text, each with its own time format.

A log is a folder of CSV files with a header: machine, time and event code, one row for each
event. Codes may hold anything, line breaks included, so a file is read by one task; sites
export many files, and those are read side by side.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import parse_time
from wearcast.spec import DEFAULT_SPEC, FleetSpec

#: How the text is laid out: quotes inside quoted values are doubled, white space counts.
TEXT_LAYOUT = {"header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class TextLog:
    path: str
    #: Name of the column with the event's code.
    code: str
    #: Pattern of its times, such as ``dd/MM/yyyy HH:mm:ss``.
    time_format: str


def read_text_log(spark: SparkSession, log: TextLog, strict: bool = False, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """The rows of one log: machine, time_text as written, the time it states, and the code.

    A time that doesn't fit the log's format in full is NULL, never guessed by another
    format; with ``strict`` it stops the job instead. An empty code without quotes is NULL, one
    in quotes is empty text; codes are otherwise kept to the letter. Repeated rows are kept.
    """
    # The reader can't tell an empty value in quotes from none unless it gets a name of its own.
    empty = uuid.uuid4().hex
    rows = spark.read.options(**TEXT_LAYOUT, multiLine="true", emptyValue=empty, mode="FAILFAST").csv(log.path)
    text = lambda name: F.when(F.col(name) == empty, "").otherwise(F.col(name))
    stated = parse_time("time_text", log.time_format)
    if strict:
        misfit = F.concat(F.lit(f"{log.path}: time doesn't fit {log.time_format}: "), F.col("time_text"))
        stated = F.when(F.col("time_text").isNotNull() & stated.isNull(), F.raise_error(misfit).cast("timestamp_ntz")).otherwise(stated)
    rows = rows.select(F.col(spec.key).cast("long").alias(spec.key), text(spec.time).alias("time_text"), text(log.code).alias("code"))
    return rows.select(spec.key, "time_text", stated.alias(spec.time), "code")


def import_text_logs(spark: SparkSession, logs: dict[str, TextLog], strict: bool = False, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """All logs as one typed event log; ``source`` names the log that a row is from."""
    return reduce(DataFrame.unionByName, [read_text_log(spark, log, strict, spec).select(F.lit(name).alias("source"), "*") for name, log in logs.items()])
