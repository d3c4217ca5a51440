"""Replay a stored table through a streaming job, for testing or backfilling."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.sources.scratch import temporary_folder
from framewell.streaming.runner import RunningJob, read_stream


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], RunningJob],
    *,
    batches: int = 3,
    restart: bool = False,
) -> DataFrame:
    """Stream all rows through a job as micro-batches of files and return its final result.

    Rows are hash-partitioned into batches, so they arrive out of event-time order.
    With `restart`, the job is stopped after its first batch and resumed from its checkpoint.
    """
    batched_df = df.withColumn("batch", F.pmod(F.xxhash64(*df.columns), F.lit(batches)))
    with temporary_folder(df.sparkSession) as temp_dir:
        staging_dir = temp_dir / "waiting"
        input_dir = temp_dir / "inbox"
        batched_df.write.partitionBy("batch").parquet(str(staging_dir))
        stream_df = read_stream(df.sparkSession, input_dir, df.schema)
        job = start_job(stream_df)
        try:
            for batch_index, partition_name in enumerate(staging_dir.glob()):
                if restart and batch_index == 1:
                    job.query.stop()
                    job = start_job(stream_df)
                (staging_dir / partition_name).move_to(input_dir / str(batch_index))
                job.query.processAllAvailable()
        finally:
            job.query.stop()
    return job.read()
