"""Status changes of calls as a stream, merged into the call table.

Between two extracts of the call register, changes of status arrive in files.
Each micro-batch is reduced to the highest change of each call and appended under
its batch number. The highest change over all batches is a call's present status,
whatever the order, batching or repetition in which changes came, so the stream
needs no state, and a batch that is written again after a restart does no harm.

``merge_changes`` then puts the present status into the call table. Changes of
calls that the register lacks are set aside; they count as soon as an extract brings
the call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.loaders import CALL_KEY, bad_call_rows, write_once
from salesmart.sources.schemas import CALL_REGISTER, CALL_STATUS_HISTORY, TENANT
from salesmart.sources.tables import Tables
from salesmart.streaming.calls import BATCH, StreamRun, start

CHANGE_FILES = "call_status_history*"
CHANGE = ["change_no", "call_status", "won_lost_indicator", "changed_on_date"]
LATEST_SCHEMA = ("call_ref_no string, company_id string, country_code string, latest struct<change_no: "
                 "bigint, call_status: string, won_lost_indicator: string, changed_on_date: timestamp_ntz>")


def read_changes(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of status changes that arrive in ``folder``, as a stream."""
    reader = spark.readStream.schema(CALL_STATUS_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{CHANGE_FILES}")


def highest_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*CALL_KEY).agg(F.max(F.struct(*CHANGE)).alias("latest"))


def follow_changes(changes: DataFrame, out: str, checkpoint: str, *, available_now: bool = True,
                   interval: str | None = None) -> StreamRun:
    """Append the highest change of each call of every micro-batch under ``out``."""
    def append(batch: DataFrame, number: int) -> None:
        (highest_changes(batch).withColumn(BATCH, F.lit(number))
         .write.mode("append").partitionBy(BATCH).parquet(out))

    writer = changes.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return StreamRun([start(writer, available_now, interval)])


def present_changes(spark: SparkSession, out: str) -> DataFrame:
    """The highest change of each call so far (tenant, call_ref_no, latest)."""
    return (spark.read.schema(LATEST_SCHEMA).parquet(out)
            .groupBy(*CALL_KEY).agg(F.max("latest").alias("latest")))


def with_present_status(calls: DataFrame, latest: DataFrame) -> DataFrame:
    """Calls that name their tenant and number, with status, outcome and
    ``status_changed_on`` of their latest change, or their own status without any.
    Rows that are equal then are kept once."""
    changed = F.col("latest").isNotNull()
    columns = []
    for name in CALL_REGISTER.fieldNames():
        own = F.col(name)
        if name in ("call_status", "won_lost_indicator"):
            own = F.when(changed, F.col(f"latest.{name}")).otherwise(own).alias(name)
        columns.append(own)
    return (calls.where(~bad_call_rows()).join(latest, on=CALL_KEY, how="left")
            .select(*columns, F.col("latest.changed_on_date").alias("status_changed_on"))
            .dropDuplicates())


def merge_changes(t: Tables, latest: DataFrame, out: str) -> DataFrame:
    """Write the call table with present statuses at ``out/call_register``, by tenant, and
    at ``out/changes_of_unknown_calls`` all changes of calls that the register lacks."""
    unknown = latest.join(t.call_register().select(*CALL_KEY), on=CALL_KEY, how="left_anti")
    write_once(t.call_status_history().join(unknown, on=CALL_KEY, how="left_semi").dropDuplicates(),
               f"{out}/changes_of_unknown_calls")
    merged = with_present_status(t.call_register(), latest)
    return write_once(merged, f"{out}/call_register", TENANT).select(*merged.columns)


def current_tables(t: Tables, merged: DataFrame) -> Tables:
    """``t`` with merged calls, so that every report shows present stages."""
    return t.with_frame("call_register", merged.drop("status_changed_on").dropDuplicates(), distinct=True)
