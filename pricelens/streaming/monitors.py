"""Stateless and windowed streams: quarantine of bad lines and hourly request
counts of the dashboard log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.plans.files import QUARANTINE_COLUMNS, quarantine_bad_rows
from pricelens.schema import BRAND_REQUESTS_SCHEMA, RAW_SNAPSHOT_SCHEMA
from pricelens.streaming.sources import file_stream


def run_quarantine_stream(spark: SparkSession, source: str, target: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Append quarantined lines to ``target`` as they arrive; return the table.

    Each line is checked on its own, so no state is kept; the Parquet file sink
    records committed files in its log, so a restart from the checkpoint neither
    repeats nor loses rows.
    """
    lines = file_stream(spark, source, RAW_SNAPSHOT_SCHEMA, files_per_trigger)
    query = (quarantine_bad_rows(lines).writeStream
             .format("parquet")
             .option("path", f"{target}/rows")
             .option("checkpointLocation", f"{target}/_checkpoint")
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(f"{target}/rows").select(*QUARANTINE_COLUMNS)


def request_window_members(requests: DataFrame, width: str = "1 hour") -> DataFrame:
    """Request counts per tumbling window, page and member.

    Every request contributes one ``session`` member (its session key) and one
    ``brand`` member (the brand it asked for on the brand page, else null).
    Keying counts by member, not by window, keeps each entry of streaming
    state to one session or brand, so even a window holding a large share of
    all requests is spread over many keys instead of one growing set.
    """
    asked = ((F.col("page") == "brand_deep_dive") & F.col("brand").isNotNull()
             & F.col("brand").rlike(r"\S"))
    members = F.array(
        F.struct(F.lit("session").alias("kind"), F.col("session_key").alias("member")),
        F.struct(F.lit("brand").alias("kind"), F.when(asked, F.col("brand")).alias("member")))
    return (requests.select(F.window("requested_at", width).alias("w"), "page",
                            F.explode(members).alias("m"))
            .groupBy("w", "page", F.col("m.kind").alias("kind"), F.col("m.member").alias("member"))
            .agg(F.count(F.lit(1)).alias("n")))


def fold_request_windows(members: DataFrame) -> DataFrame:
    """One row per window and page from the per-member counts."""
    session, brand = F.col("kind") == "session", F.col("kind") == "brand"
    known = F.col("member").isNotNull()
    return members.groupBy("w", "page").agg(
        F.sum(F.when(session, F.col("n"))).alias("requests"),
        F.count_if(session & known).alias("sessions"),
        F.sum(F.when(brand & known, F.col("n"))).alias("brand_requests"),
        F.count_if(brand & known).alias("distinct_brands"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "page",
        F.col("requests").cast("long"), F.col("sessions").cast("long"),
        F.coalesce(F.col("brand_requests"), F.lit(0)).cast("long").alias("brand_requests"),
        F.col("distinct_brands").cast("long"),
    )


def request_windows(requests: DataFrame, width: str = "1 hour") -> DataFrame:
    """Requests per tumbling window and page, with sessions and brand asks."""
    return fold_request_windows(request_window_members(requests, width))


def run_request_window_stream(spark: SparkSession, source: str, target: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Hourly request windows kept current from the request log stream.

    Every request counts however late it arrives (no watermark; the state is
    one count per hour, page and session or brand).  Each micro-batch writes
    the counts it changed under its batch id; readers take the latest version
    of each count and fold them into windows.
    """
    requests = file_stream(spark, source, BRAND_REQUESTS_SCHEMA, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/windows/batch_id={batch_id}")

    query = (request_window_members(requests).writeStream
             .outputMode("update")
             .foreachBatch(write)
             .option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    w = Window.partitionBy("w", "page", "kind", "member").orderBy(F.col("batch_id").desc())
    latest = (spark.read.parquet(f"{target}/windows")
              .withColumn("_latest", F.row_number().over(w))
              .where(F.col("_latest") == 1))
    return fold_request_windows(latest).orderBy("window_start", "page")
