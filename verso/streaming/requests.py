"""Answer search requests as they arrive in the request log, against a stored index.

A request logged twice (or late) is answered once: ``dropDuplicates`` on ``query_id``
keeps the ids already seen in the checkpoint's state store across batches and restarts.
Each micro-batch's answers are written once under its batch id, so replaying a batch
after a restart changes nothing.

A search reads its requests many times. A batch's new requests are therefore stored first and
searched as a plain table. Read from the stream, they would go through the seen ids each time,
and without adaptive execution every step would have as many tasks as the stream's state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from verso.operators import search as sr
from verso.schemas import SEARCH_REQUESTS
from verso.session import work_path
from verso.sources.convert import convert_once


def request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SEARCH_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .json(source_dir)
    )


def answer(spark: SparkSession, source_dir: str, index: DataFrame, target: str, checkpoint: str) -> None:
    """Answer every new request with its page (``query_id, rank, song_id, score, total``)."""
    fresh = request_stream(spark, source_dir).dropDuplicates(["query_id"])

    spark = index.sparkSession

    def answered(batch: DataFrame) -> DataFrame:
        asked = work_path(spark, "requests", f"asked-{uuid.uuid4().hex}")
        batch.write.parquet(asked)
        return sr.search(index, spark.read.schema(batch.schema).parquet(asked))

    def write(batch: DataFrame, batch_id: int) -> None:
        convert_once(spark, lambda: answered(batch), f"{target.rstrip('/')}/batch={batch_id:012d}")

    q = fresh.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def answers(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("query_id", "rank", "song_id", "score", "total")
