"""Test shuffle volume and the number of rows per task."""

from pyspark.sql.functions import lit

from cytoloom.operators import ranking
from cytoloom.session import changed_settings
from cytoloom.sources.store import Store
from cytoloom.streaming.admission import IncrementalLoad
from tests.support import make_dataframe, sheet_row

NO_AQE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_shuffle_metrics(df, column: str) -> list[tuple[int, int]]:
    """Run the query and return (row count, partition count) for each shuffle that includes the column."""
    with changed_settings(df.sparkSession, NO_AQE_SETTINGS):
        df = df.select("*")
        df.collect()
    metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            metrics.append(
                (
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    node.numPartitions(),
                )
            )
    return metrics


def max_shuffled_rows(df, column: str) -> int:
    return max((n_rows for n_rows, _ in collect_shuffle_metrics(df, column)), default=0)


def test_ranking_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_ROWS_PER_TASK", 1024, raising=False)
    n_tasks = spark.sparkContext.defaultParallelism + 9
    ranked_df = ranking.rank_counts(
        spark.range(0, n_tasks * 1024, 1, 2).withColumn("kind", lit(1)), ["kind"], "id"
    )
    assert [
        n_partitions for _, n_partitions in collect_shuffle_metrics(ranked_df, "id")
    ] == [n_tasks]
    assert ranked_df.filter("all_below = id AND all_tied = 1").count() == n_tasks * 1024


class ShuffleTrackingStore(Store):
    """A store that records, for each write to `table`, the row count of the largest shuffle that includes `column`."""

    def __init__(self, spark, table: str, column: str):
        super().__init__(spark)
        self.table = table
        self.column = column
        self.shuffled = []

    def save(self, df, folder: str) -> None:
        if folder.startswith(f"{self.path}/{self.table}/"):
            self.shuffled.append(max_shuffled_rows(df, self.column))
        super().save(df, folder)


def make_mostly_valid_rows() -> list[dict]:
    """Return rows for 200 valid samples, plus one duplicate sample and one invalid row."""
    return [
        *map(sheet_row, range(200)),
        sheet_row(200, sample="s7"),
        sheet_row(201, age="old"),
    ]


def test_incremental_load_shuffles_full_rows_only_for_duplicate_samples(spark):
    store = ShuffleTrackingStore(spark, "loaded_rows", "b_cell")
    rows = make_mostly_valid_rows()
    for batch in (rows[:100], rows[100:]):
        with store.change() as transaction:
            assert (
                IncrementalLoad(
                    transaction, make_dataframe(spark, "sheet_rows", batch), "store"
                ).rows.count()
                == 100
            )
    assert max(store.shuffled) <= 2
