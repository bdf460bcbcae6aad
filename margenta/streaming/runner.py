"""Shared streaming utilities: query startup, deduplication and keyed output tables.

Each job stores its checkpoint in its target directory, so restarting with the same target resumes
where it stopped. No job sets a watermark, because restatements must apply however late they arrive.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from margenta.operators.joins import look_up
from margenta.operators.versions import latest_per_key
from margenta.schema import PRODUCT_LINE
from margenta.session import set_defaults
from margenta.sources.published import Changes, PublishedTable, TableVersion

# Write count at which a table's small writes are compacted, to keep its version files bounded.
MOST_WRITES = 64
BUCKETS_PER_YEAR = 16

# Without a watermark, state grows with the key count, so store it on disk and checkpoint changelogs.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query triggered at an interval such as ``"5 minutes"``, or else ``availableNow``.

    ``STATE_STORE_CONFIG`` applies only to this query and does not override session settings.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = dict(STATE_STORE_CONFIG)
    if spark.sparkContext.master.startswith("local"):
        # Each partition has its own state store, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_settings = set_defaults(spark, settings)
    try:
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{target}/checkpoint"
        )
    finally:
        for name in applied_settings:
            spark.conf.unset(name)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, across batches and restarts.

    Spark's streaming deduplication has no map-side combine. Each task therefore deduplicates its
    Arrow batches before the shuffle, so a burst of redeliveries does not skew one state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch[key].to_pandas().duplicated().to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def has_batch(table: PublishedTable, batch_id: int) -> bool:
    """Return whether a micro-batch is already committed, as Spark may replay it after a restart."""
    last_batch_id = table.version.notes.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise ValueError(
            f"{table.root} is ahead of its stream, whose checkpoint must be lost"
        )
    return last_batch_id == batch_id


def append_batch(table: PublishedTable, df: DataFrame, **metadata) -> None:
    """Append a micro-batch to a table and compact small writes as needed."""
    table.append(df, **metadata)
    table.merge_small_writes(MOST_WRITES)


def year_bucket_partition() -> Column:
    """Return a partition ID for dated rows, from the year and a hash of the product line."""
    bucket = pmod(F.hash(*PRODUCT_LINE), lit(BUCKETS_PER_YEAR))
    return col("ano").cast("bigint") * BUCKETS_PER_YEAR + bucket


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Upserts are append-only, so their cost is proportional to the batch size. Reads select the
    latest row per key, by ``order`` and then by arrival. ``part``, an integer derived from the key,
    partitions the table so that a batch reads and compacts only the affected partitions. A
    partition is compacted once its other writes add up to the size of its largest, which keeps both
    read and write amplification within a constant factor.
    """

    # Write count bounds: fewer are not worth compacting, and more create too many small files.
    FOLD_BETWEEN = (8, MOST_WRITES)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        part: Column | None = None,
        pending: Changes | None = None,
    ) -> None:
        self.table = PublishedTable(
            spark, root, [] if part is None else ["part"], pending
        )
        self.keys = keys
        self.order = (*order, "arrival")
        self.part = part

    def upsert(self, df: DataFrame, **metadata) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        df = df.withColumn("arrival", lit(self.table.version.number).cast("bigint"))
        if self.part is not None:
            df = df.withColumn("part", self.part).hint("rebalance", "part")
        self.table.append(df, **metadata)
        self._fold()

    def _fold(self) -> None:
        min_writes, max_writes = self.FOLD_BETWEEN
        sizes_by_partition = defaultdict(list)
        for folder, size in self.table.version.folders.items():
            sizes_by_partition[folder.partition("/part=")[2]].append(size)
        partitions_to_compact = [
            part
            for part, sizes in sizes_by_partition.items()
            if len(sizes) > min_writes and sum(sizes) >= 2 * max(sizes)
        ]
        if partitions_to_compact and self.part is None:
            self.table.replace(self._current(self.table.read()))
        elif partition_ids := list(map(int, partitions_to_compact)):
            compacted_df = self._current(self._read_parts(partition_ids)).hint(
                "rebalance", "part"
            )
            self.table.replace_partitions(compacted_df, partition_ids)
        self.table.merge_small_writes(max_writes)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``among`` on its key columns."""
        if among is None or self.part is None:
            df = self.table.read()
        else:
            affected_partitions = among.select(self.part).distinct().collect()
            df = self._read_parts([part for (part,) in affected_partitions])
        if among is not None:
            df = look_up(df, among, among.columns, "left_semi")
        return self._current(df).drop("arrival", "part")

    def _read_parts(self, partition_ids: Sequence[int]) -> DataFrame:
        version = self.table.version
        suffixes = tuple(f"/part={part}" for part in partition_ids)
        folders = {
            name: size
            for name, size in version.folders.items()
            if name.endswith(suffixes)
        }
        return self.table.read(TableVersion(0, version.schema, folders)).where(
            col("part").isin(partition_ids)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        writes = {folder.partition("/")[0] for folder in self.table.version.folders}
        return df if len(writes) <= 1 else latest_per_key(df, self.keys, self.order)
