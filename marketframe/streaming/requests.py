"""Streaming prediction requests: scoring once per request, and hourly counts.

Retries are identical rows that may arrive in a later batch.  Each batch therefore leaves out the
requests that other batches have stored.  Copies of a request share ``received_at``, so only what is
stored for the batch's own arrival dates is looked at, however late the batch is: these are the outer
folders, so no batch lists what others hold.  A batch that is replayed after a stop replaces its own
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.models import served_models
from marketframe.operators.requests import RESULT_COLUMNS, parse_requests, score_parsed
from marketframe.session import cut_lineage, new_work_dir
from marketframe.sources.tables import read_table
from marketframe.streaming.sources import table_stream, table_stream_path

STORED = [T.StructField("arrival_date", T.DateType()), T.StructField("batch_id", T.LongType())]
"""Partition columns of what a request stream stores."""

NO_DATE = "__HIVE_DEFAULT_PARTITION__"
"""Spark's folder name for rows without a date."""

RESULTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("model_id", T.LongType()), T.StructField("predicted_volume", T.LongType()),
    T.StructField("error", T.StringType()),
])

COUNTED = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("late", T.BooleanType()),
])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has stored so far (nothing before its first batch)."""
    schema = T.StructType([*schema.fields, *STORED])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _stored_on(spark: SparkSession, path: str, dates: list[dt.date]) -> DataFrame:
    """``request_id, batch_id`` of what a stream has stored for the given arrival dates."""
    folders = [spark._jvm.org.apache.hadoop.fs.Path(f"{path}/arrival_date={d or NO_DATE}")
               for d in dates]
    held = [f.toString() for f in folders
            if f.getFileSystem(spark._jsc.hadoopConfiguration()).exists(f)]
    schema = "request_id long, batch_id long"
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*held)


def new_requests(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Each request of a batch once, without those that other batches stored in ``path``."""
    batch = (batch.dropDuplicates(["request_id"])
             .withColumns({"batch_id": F.lit(batch_id).cast("long"),
                           "arrival_date": F.to_date("received_at")}))
    dates = [r[0] for r in batch.select("arrival_date").distinct().collect()]
    held = _stored_on(batch.sparkSession, path, dates).where(F.col("batch_id") != batch_id)
    return batch.join(held.select("request_id"), "request_id", "left_anti")


def _store(rows: DataFrame, path: str) -> None:
    """Write a batch's rows, few files a date; replaying the batch replaces them."""
    (rows.hint("rebalance", "arrival_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_date", "batch_id").parquet(path))


def start_scoring(requests: DataFrame, served: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Score each request once and append results to the Parquet table ``output``."""
    def score(batch: DataFrame, batch_id: int) -> None:
        fresh = cut_lineage(new_requests(batch, batch_id, output))
        own = [f.name for f in STORED]
        _store(score_parsed(parse_requests(fresh), served, own).select(*RESULT_COLUMNS, *own),
               output)

    writer = requests.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """The results that a scoring stream has stored."""
    return _stored(spark, output, RESULTS).select(RESULT_COLUMNS)


def predict_volume_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the requests as a stream; return the output table once all have arrived."""
    root = new_work_dir(spark, "predict_stream")
    served = served_models(read_table(spark, base_dir, "volume_models"))
    requests = table_stream(spark, table_stream_path(base_dir, "predict_requests"),
                            "predict_requests")
    start_scoring(requests, served, f"{root}/results", f"{root}/checkpoint").awaitTermination()
    return read_results(spark, f"{root}/results")


def is_late(late_after: str = "24 hours") -> F.Column:
    return F.col("received_at") > F.col("sent_at") + F.expr(f"INTERVAL {late_after}")


def start_hourly_counts(requests: DataFrame, output: str, checkpoint: str,
                        late_after: str = "24 hours",
                        available_now: bool = True) -> StreamingQuery:
    """Store each request once, told apart as late or on time.

    No client's clock can make others' requests late or lost: nothing is left out by time.
    :func:`read_hourly_counts` and :func:`read_late_requests` read the two tables.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        fresh = cut_lineage(new_requests(batch, batch_id, f"{output}/requests")
                            .withColumn("late", F.coalesce(is_late(late_after), F.lit(False)))
                            .select(*COUNTED.fieldNames(), "batch_id", "arrival_date"))
        hour = F.date_trunc("hour", "sent_at").alias("window_start")
        _store(fresh.where("NOT late").groupBy("batch_id", "arrival_date", hour, "symbol")
               .agg(F.count("*").alias("n_requests")), f"{output}/hourly")
        _store(fresh, f"{output}/requests")

    writer = requests.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """On-time requests and their symbols per hour of sending time."""
    schema = "window_start timestamp, symbol string, n_requests long, batch_id long, " \
             "arrival_date date"
    return (spark.read.schema(schema).parquet(f"{output}/hourly")
            .groupBy("window_start").agg(F.sum("n_requests").alias("n_requests"),
                                         F.countDistinct("symbol").alias("n_symbols")))


def read_late_requests(spark: SparkSession, output: str) -> DataFrame:
    """The requests set aside because they arrived too late."""
    return _stored(spark, f"{output}/requests", COUNTED).where("late").drop("late")


def requests_per_hour_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly on-time request counts from the request stream."""
    root = new_work_dir(spark, "hourly_requests")
    requests = table_stream(spark, table_stream_path(base_dir, "predict_requests"),
                            "predict_requests")
    start_hourly_counts(requests, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return read_hourly_counts(spark, f"{root}/counts")


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the hourly counts hold once the stream has consumed every row.

HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', sent_at) AS window_start, count(*) AS n_requests,
       count(DISTINCT symbol) AS n_symbols
FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM predict_requests)
      WHERE rn = 1)
WHERE NOT (received_at > sent_at + INTERVAL 24 HOURS)
GROUP BY 1"""
