"""Split a large feed into batches that can be ingested one at a time."""

from pyspark.sql import DataFrame

from loanloom.functions.draws import uniform_int
from loanloom.runtime.session import get_shuffle_partitions
from loanloom.schemas import LINE_ID_COL
from loanloom.sinks.versions import new_version

N_BATCHES = 1000
SEED = 123

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def split_feed(
    feed_df: DataFrame, output_path: str, n_batches: int = N_BATCHES, seed: int = SEED
) -> DataFrame:
    """Randomly split the feed lines into ``batch_no=<n>`` partitions and return them with their ``batch_no``.

    Each partition holds newline-delimited JSON, one object per line with its id, timestamp and raw text, so
    arbitrary text is preserved and versions of a key can still be resolved by arrival order. The same
    random value determines a line's batch and its task, which balances the tasks without a sampling
    pass. A small batch is written as one or two files, and a very large one as many.
    """
    spark = feed_df.sparkSession
    batched_df = feed_df.withColumn(
        "batch_no", uniform_int(n_batches, LINE_ID_COL, seed, "batch")
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    with new_version(spark, output_path) as version_dir:
        writer = batched_df.repartitionById(
            n_tasks, uniform_int(n_tasks, LINE_ID_COL, seed, "batch")
        ).write.partitionBy("batch_no")
        writer.json(version_dir, timestampFormat=_TIMESTAMP_FORMAT)
    return batched_df
