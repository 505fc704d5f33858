"""SparkSession setup and shared helpers for checkpointing, concurrency and serialization."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cross-validation folds and tuning trials repeat the same plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's default config. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tillwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def records_to_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of records. Missing fields become null and extra fields are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize `action` so that it runs only on the first call. Concurrent callers block until the result is ready."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value with each task so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
