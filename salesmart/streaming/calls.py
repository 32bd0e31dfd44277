"""The call register as a stream of arriving files.

``load_call_stream`` is the streaming form of the call loader: arriving
files are read with the declared schema, rows without tenant or call
number go to a quarantine table, every other row is added once to a
tenant-partitioned clean table. Both outputs are Parquet file sinks, which
commit each micro-batch through their own log, so a stop at any point and
a restart from the checkpoint give the same tables as one uninterrupted
run. No watermark is used: a row is never dropped for arriving late, so
the de-duplication state keeps a fingerprint of every distinct row.

The continuously maintained counts (leads per location and month, wins
and losses per dealer and month, revenue legs per location and month)
keep their aggregation state in the checkpoint and append the groups each
micro-batch changed, tagged with the batch id, to an output table;
``read_latest`` returns the current value of every group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.functions.amounts import row_count
from salesmart.functions.fingerprint import row_fingerprint
from salesmart.functions.labels import year_month_key
from salesmart.functions import predicates as P
from salesmart.functions.predicates import LOST, WON
from salesmart.operators.equipment import (
    left_match_any_tenant, models_by_id, scoped_equipment, tenant_sets,
)
from salesmart.operators.joins import bounded_broadcast
from salesmart.operators.legs import amount_legs
from salesmart.plans import call_base as B
from salesmart.sources.loaders import bad_call_rows
from salesmart.sources.schemas import CALL_REGISTER, TENANT
from salesmart.sources.tables import Tables

BATCH = "_batch"


QUARANTINE = "_quarantine"

# The call register and its later extracts, each a file or a folder of files, but
# not the quarantine table: names that end within its suffix, leave it at one of its
# letters or go on after it.
CALL_FILES = "call_register{%s}" % ",".join(
    [QUARANTINE[:k] for k in range(len(QUARANTINE))]
    + [f"{QUARANTINE[:k]}[^{letter}]*" for k, letter in enumerate(QUARANTINE)] + [f"{QUARANTINE}?*"])


def read_call_stream(spark: SparkSession, folder: str, glob: str = CALL_FILES,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Call register files arriving in ``folder``, as files or in folders whose
    names match ``glob``."""
    reader = spark.readStream.schema(CALL_REGISTER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def distinct_stream(calls: DataFrame) -> DataFrame:
    """Each identical row once across all micro-batches (state keeps a
    fingerprint per distinct row)."""
    cols = CALL_REGISTER.fieldNames()
    return (calls.withColumn("_row", row_fingerprint(cols))
            .dropDuplicates(["_row"]).drop("_row"))


@dataclass
class StreamRun:
    queries: list[StreamingQuery]

    def wait(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start(writer: DataStreamWriter, available_now: bool, interval: str | None) -> StreamingQuery:
    """Start a stream over the files present, or one that looks for new ones at an interval."""
    when = {"availableNow": True} if available_now else {"processingTime": interval or "1 minute"}
    return writer.trigger(**when).start()


def load_call_stream(calls: DataFrame, out: str, checkpoint: str, *,
                     available_now: bool = True, interval: str | None = None) -> StreamRun:
    """Start the clean and quarantine sinks for a call stream."""
    bad = bad_call_rows()
    clean = distinct_stream(calls.where(~bad))
    quarantine = distinct_stream(calls.where(bad))
    q1 = start(clean.writeStream.format("parquet").outputMode("append")
                  .partitionBy(*TENANT).option("path", f"{out}/call_register")
                  .option("checkpointLocation", f"{checkpoint}/call_register"),
                  available_now, interval)
    q2 = start(quarantine.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out}/call_register_quarantine")
                  .option("checkpointLocation", f"{checkpoint}/call_register_quarantine"),
                  available_now, interval)
    return StreamRun([q1, q2])


def read_clean_calls(spark: SparkSession, out: str) -> DataFrame:
    """The clean table written by ``load_call_stream`` (committed files only)."""
    return spark.read.schema(CALL_REGISTER).parquet(f"{out}/call_register").select(
        *CALL_REGISTER.fieldNames())


# ------------------------------------------------------------ maintained counts

def _upsert_writer(out: str):
    def write_batch(df: DataFrame, batch_id: int) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy(BATCH).parquet(out))
    return write_batch


def maintain(agg: DataFrame, out: str, checkpoint: str, *, available_now: bool = True,
             interval: str | None = None) -> StreamRun:
    """Run a streaming aggregation in update mode, appending the changed
    groups of every micro-batch (with its batch id) under ``out``."""
    writer = (agg.writeStream.outputMode("update").foreachBatch(_upsert_writer(out))
              .option("checkpointLocation", checkpoint))
    return StreamRun([start(writer, available_now, interval)])


def read_latest(spark: SparkSession, out: str, keys: list[str],
                snapshot: str | None = None) -> DataFrame:
    """Current value of every group: its row from the latest micro-batch.
    A micro-batch replayed after a restart writes identical rows, which
    count once. With a ``snapshot`` written by ``compact`` only the batches
    after it are read."""
    rows = spark.read.parquet(out)
    if snapshot:
        compacted = spark.read.parquet(snapshot)
        last = compacted.agg(F.max(BATCH)).first()[0]
        rows = compacted.unionByName(rows.where(F.col(BATCH) > F.lit(last)))
    rows = rows.dropDuplicates()
    latest = rows.groupBy(*keys).agg(F.max(BATCH).alias("_latest")).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_latest")
    cond = ([F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
            + [F.col(BATCH) == F.col("_latest")])
    return rows.join(latest, cond, "inner").select(*[c for c in rows.columns if c != BATCH])


def compact(spark: SparkSession, out: str, keys: list[str], compacted: str) -> DataFrame:
    """Write the current value of every group (``read_latest``) as a single
    snapshot at ``compacted``, tagged with the latest batch id, so readers
    of a long-running stream need not scan every micro-batch's updates.
    Later micro-batches keep appending to ``out``; ``read_latest`` combines
    the snapshot with them."""
    rows = spark.read.parquet(out)
    last = rows.agg(F.max(BATCH)).first()[0]
    snapshot = read_latest(spark, out, keys).withColumn(BATCH, F.lit(last).cast("bigint"))
    snapshot.write.partitionBy(BATCH).parquet(compacted)
    return spark.read.parquet(compacted)


def lead_counts(calls: DataFrame, t: Tables) -> DataFrame:
    """Streaming lead counts per location and creation month."""
    leads = distinct_stream(calls.where(B.lead_calls()))
    rows = left_match_any_tenant(leads, models_by_id(t.equipment()),
                                 tenant_sets(t.category_type_link()))
    return rows.groupBy(*TENANT, "company_location_code",
                        year_month_key("created_on_date").alias("month")).agg(row_count().alias("n"))


def win_loss_counts(calls: DataFrame) -> DataFrame:
    """Streaming won and lost sales calls per dealer and creation month."""
    cond = (P.dealer_level() & (F.col("call_category") == P.SALES)
            & (F.col("call_status") == P.CLOSED_STATUS)
            & F.col("won_lost_indicator").isin(WON, LOST))
    rows = distinct_stream(calls.where(cond))
    won = F.col("won_lost_indicator") == WON
    return rows.groupBy(*TENANT, "organogram_level_code",
                        year_month_key("created_on_date").alias("month")).agg(
        F.sum(F.when(won, 1).otherwise(0)).cast("bigint").alias("won"),
        F.sum(F.when(won, 0).otherwise(1)).cast("bigint").alias("lost"))


def revenue_by_location(calls: DataFrame, t: Tables) -> DataFrame:
    """Streaming revenue over the four amount legs per location and month."""
    rows = distinct_stream(calls.where(B.revenue_calls(None)))
    scoped = bounded_broadcast(scoped_equipment(t.equipment(), t.category_type_link()))
    legs = amount_legs(rows.join(scoped, on=TENANT + ["equipment_id"], how="inner"))
    return legs.groupBy(*TENANT, "company_location_code",
                        year_month_key("created_on_date").alias("month")).agg(
        F.coalesce(F.sum("charge_amount"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        row_count().alias("legs"))
