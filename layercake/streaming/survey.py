"""Streaming daily survey tallies.

Rows may arrive months after their submission date, so no watermark drops
them: the aggregation state holds one small row per submission date, and
update mode emits the changed dates each micro-batch. The latest emitted row
of each date is its current tally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import coerce_text_number, to_day
from layercake.streaming.common import fresh_stream_dir, read_table_stream, run_available, write_batch


def daily_tallies(responses: DataFrame) -> DataFrame:
    salary = coerce_text_number("salary_text")
    return responses.groupBy(to_day("submitted_at").alias("survey_date")).agg(
        F.count(F.lit(1)).alias("responses"), F.count(salary).alias("salaried"), F.avg(salary).alias("average_salary")
    )


def tally_stream(responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    writer = (daily_tallies(responses).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_tallies(updates: DataFrame) -> DataFrame:
    """The latest emitted tally of each date."""
    w = Window.partitionBy("survey_date").orderBy(F.col("batch_id").desc())
    return updates.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select(
        "survey_date", "responses", "salaried", "average_salary"
    )


def survey_stream_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream survey responses into daily tallies: responses, salaried responses and mean salary."""
    base = fresh_stream_dir(spark, "survey_daily")
    run_available(tally_stream(read_table_stream(spark, data_dir, "survey_responses"), f"{base}/updates", f"{base}/cp"))
    return current_tallies(spark.read.parquet(f"{base}/updates"))
