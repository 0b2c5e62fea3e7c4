"""Starting streaming jobs, resuming them, and running a finite input to its end."""

from __future__ import annotations

import os
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.parts_source import FORMAT, BatchParts
from tidewater.streaming.processor import Processor, Publisher
from tidewater.streaming.store import OutputTables

P = TypeVar("P", bound=Processor)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream: DataFrame, process, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _messages(job: Processor, stream: DataFrame, folder: str, trigger: dict | None) -> StreamingQuery:
    return _start(stream, job.process, os.path.join(folder, "checkpoint"), trigger)


def _results(job: Processor, spark: SparkSession, folder: str, trigger: dict | None) -> list[StreamingQuery]:
    spark.conf.set(STATE_STORE, ROCKSDB)  # keyed state with timers needs it
    spark.dataSource.register(BatchParts)

    def parts(table: str, schema: T.StructType) -> DataFrame:
        return spark.readStream.format(FORMAT).schema(schema).option("path", job.store.folder(table)).load()

    return [
        _start(rows, job.emit(name), os.path.join(folder, f"checkpoint-{name}"), trigger, job.output_modes.get(name, "append"))
        for name, rows in job.results(parts).items()
    ]


def drain(queries: list[StreamingQuery]) -> None:
    """Let queries process all that is there, then stop them; raises the error of one that failed."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def prepare(job: type[P], spark: SparkSession, folder: str, publish: Publisher | None = None, **options) -> P:
    return job(OutputTables(spark, os.path.join(folder, "tables")), publish, **options)


def start_job(job: type[P], stream: DataFrame, folder: str, publish: Publisher | None = None,
              trigger: dict | None = None, **options) -> tuple[list[StreamingQuery], P]:
    """Start a job such as ``FraudStream`` on a live ``stream`` and return its queries.

    ``folder`` holds its tables, state and checkpoints: a later call with the same
    folder goes on where the last one stopped.  ``publish`` receives the message
    texts of final results (``sources.to_kafka`` or ``to_folder``), and ``options``
    are the job's own, such as ``window_ms``.
    """
    processor = prepare(job, stream.sparkSession, folder, publish, **options)
    queries = [_messages(processor, stream, folder, trigger)]
    return queries + _results(processor, stream.sparkSession, folder, trigger), processor


def run_available(job: type[P], stream: DataFrame, folder: str, publish: Publisher | None = None, **options) -> P:
    """Process what there is and stop; windows that are still open stay so, and the job can go on later."""
    processor = prepare(job, stream.sparkSession, folder, publish, **options)
    drain([_messages(processor, stream, folder, None)])
    drain(_results(processor, stream.sparkSession, folder, None))
    return processor


def run_to_end(job: type[P], stream: DataFrame, folder: str, publish: Publisher | None = None, **options) -> P:
    """Process what there is as the end of the input: all open windows close, and the job is over."""
    processor = prepare(job, stream.sparkSession, folder, publish, **options)
    drain([_messages(processor, stream, folder, None)])
    processor.end_input()
    drain(_results(processor, stream.sparkSession, folder, None))
    return processor
