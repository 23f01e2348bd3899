"""Collect shuffle metrics from Spark's status store for the jobs run in a ``with`` block."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle and input metrics aggregated across stages.

    ``rows`` and ``size`` are the total shuffle records and bytes written, ``fullest_task`` is the
    maximum number of shuffle records read by one task, and ``scanned`` counts rows read from files.
    """

    rows: int = 0
    fullest_task: int = 0
    size: int = 0
    scanned: int = 0


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics that are populated when the block exits. Streaming jobs are included."""
    scala_context = spark.sparkContext._jsc.sc()
    status_store = scala_context.statusStore()
    metrics = ShuffleMetrics()

    def iterate_stages_newest_first() -> Iterator:
        scala_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return _iterate_scala_seq(
            status_store.stageList(None, False, False, empty_quantiles, None)
        )

    baseline_stage_id = next(
        (stage.stageId() for stage in iterate_stages_newest_first()), -1
    )
    yield metrics
    for stage in iterate_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows += stage.shuffleWriteRecords()
        metrics.size += stage.shuffleWriteBytes()
        metrics.scanned += stage.inputRecords()
        if stage.shuffleReadRecords() > metrics.fullest_task:
            for task in _iterate_scala_seq(
                status_store.taskList(
                    stage.stageId(), stage.attemptId(), stage.numTasks()
                )
            ):
                records_read = (
                    task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                )
                metrics.fullest_task = max(metrics.fullest_task, records_read)


def _iterate_scala_seq(scala_seq) -> Iterator:
    iterator = scala_seq.iterator()
    while iterator.hasNext():
        yield iterator.next()
