"""SparkSession creation, default configuration and shuffle tuning."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Joins on the client key rely on AQE to split partitions that are still skewed after salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Employee and client rows explode into hundreds of days, so small shuffles need parallelism too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Punches compress to a few bytes each, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A 128 MB input split would hold 20 million punches and emit a large client's rows as a single
    # shuffle block, which AQE cannot split.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled daily rows grow to about ten times their compressed size in a hash table or sort.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Jobs share most stages; omitting the stage ID from class names lets them reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # With string keys, the two-level aggregation hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Streams keep state for every employee-day, which does not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A micro-batch may touch 1-2 years of weekly partitions, too few to justify a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# These settings only take effect at session startup.
STARTUP_DEFAULTS = {
    # A single job generates more classes than the default of 100 and would evict hot code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Streams checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Bytes of the largest input per initial shuffle partition.
INPUT_PER_PARTITION = 16 * 2**20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# The last value set by ``tune_shuffle_partitions``, used to distinguish it from a user override.
_TUNED_PARTITIONS_KEY = "shiftsignal.fittedPartitions"

_stream_start_lock = Lock()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding values set by the cluster or the caller."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, a proxy for the data volume the session is sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which ``tune_shuffle_partitions`` may raise."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, unless the caller has set it.

    AQE coalesces small partitions but cannot split those of an aggregation. With a fixed
    partition count, each task's hash table would grow with the input.
    """
    configured_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    if configured_partitions not in (None, spark.conf.get(_TUNED_PARTITIONS_KEY, None)):
        return
    required_partitions = ceil(input_bytes / INPUT_PER_PARTITION)
    for key in (_INITIAL_PARTITIONS_KEY, _TUNED_PARTITIONS_KEY):
        if required_partitions > get_shuffle_partitions(spark):
            spark.conf.set(key, str(required_partitions))
        else:
            spark.conf.unset(key)


@contextmanager
def fitted_state(spark: SparkSession) -> Iterator[None]:
    """Raise the state partition count to the initial shuffle count for streams started in the block.

    Stateful streams do not use AQE, and spill when a partition is too large to sort in memory.
    A stream that resumes from a checkpoint keeps its existing partition count.
    """
    with _stream_start_lock:
        original_partitions = get_shuffle_partitions(spark)
        state_partitions = max(
            original_partitions, int(spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or 0)
        )
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", str(original_partitions))


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    settings = STARTUP_DEFAULTS | (conf or {})
    builder = SparkSession.builder.appName("shiftsignal").config(map=settings)
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
