"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoloom.sources.filesystem import SharedPath

# Used for tables as large as the input. Ids take up most of their space and compress poorly with Snappy.
ZSTD_PARQUET_OPTIONS = {"compression": "zstd"}

_scope: ContextVar[str] = ContextVar("scratch_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the
    process.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="cytoloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is deleted when the application or enclosing :func:`scratch_scope` ends."""
    root = _scope.get(None) or _get_scratch_root(
        spark.sparkContext, get_shared_dir(spark)
    )
    return f"{root}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch files that this thread wrote inside the block."""
    scope_dir = new_scratch_path(spark, "scope")
    cleanup = SharedPath(spark, scope_dir).make_temporary_folder()
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        cleanup()


@cache
def _get_scratch_root(context: SparkContext, shared: str) -> str:
    root = f"{shared.rstrip('/')}/scratch-{uuid4().hex}"
    SharedPath(context, root).make_temporary_folder()
    return root


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage. Use for results that are read more than once."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_lookup_table(df: DataFrame, **options: str) -> DataFrame:
    """Materialize an aggregate as Parquet before it is joined back on a skewed key.

    Spark then knows its actual size and broadcasts it only if it is small. Otherwise it gets its own
    shuffle, so adaptive query execution can split skewed partitions, which it cannot do when a join reuses
    the aggregation's partitioning. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "lookup")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few in-memory rows, such as model parameters."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def choose_partition_count(spark: SparkSession, num_groups: int) -> int:
    """Choose a partition count for expensive per-group work that limits both hash collisions and idle tasks."""
    return min(parallelism(spark), 2 * max(num_groups, 1))


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
