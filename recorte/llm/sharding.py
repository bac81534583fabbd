"""Partition a corpus into size-balanced shards using a fixed number of virtual slots.

    _slot_map/<version>.json
    records/write=<write>/shard=<shard>/part-*.parquet

A record's slot is a hash of its id and never changes. Byte sizes are summed per slot, and a slot map assigns each slot
to a shard. Rebalancing or changing the shard count updates the map and copies only the reassigned slots. The map is
published last and all its versions are retained, so readers see a consistent snapshot and can pin an older version.
"""

import itertools
import math
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from recorte.errors import SettingsError
from recorte.frames import (
    column,
    create_empty_df,
    create_local_df,
    rename_conflicting_columns,
)
from recorte.llm.slot_map import rebalance_slots
from recorte.sinks.editions import EditionStore
from recorte.sinks.parquet import write_parquet

DEFAULT_SLOTS = 8192
# Limits the size of the slot map, which is the only data collected to the driver or broadcast.
MAX_SLOTS = 1 << 18
DEFAULT_TOLERANCE = 0.002
BYTES_PER_TASK = 256 << 20
RESERVED_COLUMNS = [
    "shard",
    "position",
    "virtual_slot",
    "slot_rank",
    "slot_start",
    "write",
    "task",
]


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null), plus one byte for the record terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def virtual_slot(slots: int) -> Column:
    """Hash a record to a slot by `doc_id`, which spreads out duplicate texts, or by `text` if the id is null."""
    key_hash = xxhash64(
        col("doc_id").cast("string"), when(col("doc_id").isNull(), col("text"))
    )
    return pmod(key_hash, lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotMap:
    """One version of the shard layout, with each slot's row count, byte size, owning shard and write id."""

    version: int
    shards: int
    schema: dict
    rows: list[int]
    sizes: list[int]
    owners: list[int]
    writes: list[str]

    def filled_slots(self) -> list[int]:
        """Return the non-empty slots, sorted by shard and then in read order within each shard."""
        return sorted(
            (slot for slot, row_count in enumerate(self.rows) if row_count),
            key=self.owners.__getitem__,
        )


class ShardedCorpus:
    """A sharded corpus stored in `folder`, which need not exist yet. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._maps = EditionStore(spark, folder, "slot_map")
        self._records = f"{self._maps.root}/records"

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load the given version of the slot map, or the current one by default."""
        return SlotMap(**self._maps.description(version))

    def write(
        self,
        docs: DataFrame,
        num_shards: int,
        slots: int = DEFAULT_SLOTS,
        tolerance: float = DEFAULT_TOLERANCE,
    ) -> SlotMap:
        """Write `docs`, with all columns, as the new corpus version. Costs one scan for slot sizes and one shuffle.

        Shard totals of `record_size` differ by at most `tolerance` times their mean, or else by one slot, as when a
        single text is larger than a shard. Choose `slots` so that one slot fits in a task.

        All rows are kept, including those with a null id or text. Rows with the same id share a slot and are sorted by
        text. Empty input gives empty shards. Columns named in `RESERVED_COLUMNS` are renamed with the suffix `_origem`.
        `docs` is scanned twice and must return the same rows both times.
        """
        if not 1 <= num_shards <= slots <= MAX_SLOTS:
            raise SettingsError(
                f"There must be at least one shard, a slot for each, and at most {MAX_SLOTS} slots."
            )
        docs = rename_conflicting_columns(docs, RESERVED_COLUMNS)
        docs_with_slot = docs.withColumn("virtual_slot", virtual_slot(slots))
        row_counts, sizes = [0] * slots, [0] * slots
        for slot, count, size in (
            docs_with_slot.groupBy("virtual_slot")
            .agg(F.count("*"), F.sum(record_size()))
            .collect()
        ):
            row_counts[slot], sizes[slot] = count, size
        owners = rebalance_slots(
            [slot % num_shards for slot in range(slots)], sizes, num_shards, tolerance
        )
        version, write_id = self._maps.draft()
        layout = SlotMap(
            version,
            num_shards,
            docs.schema.jsonValue(),
            row_counts,
            sizes,
            owners,
            [write_id] * slots,
        )

        slot_window = Window.partitionBy("shard", "task", "virtual_slot").orderBy(
            "doc_id", "text"
        )
        partitioned = self._deal(docs_with_slot, layout, layout.filled_slots())
        return self._commit(
            partitioned.withColumn("slot_rank", row_number().over(slot_window) - 1),
            layout,
            write_id,
        )

    def rebalance(
        self, num_shards: int | None = None, tolerance: float = DEFAULT_TOLERANCE
    ) -> SlotMap:
        """Update the slot map for a new `num_shards` or a tighter `tolerance`, and copy the reassigned slots."""
        old_layout = self.slot_map()
        num_shards = old_layout.shards if num_shards is None else num_shards
        owners = rebalance_slots(
            old_layout.owners, old_layout.sizes, num_shards, tolerance
        )
        version, write_id = self._maps.draft()
        write_ids = [
            old_id if old_layout.owners[slot] == owners[slot] else write_id
            for slot, old_id in enumerate(old_layout.writes)
        ]
        new_layout = replace(
            old_layout,
            version=version,
            shards=num_shards,
            owners=owners,
            writes=write_ids,
        )
        moved_slots = [
            slot for slot in new_layout.filled_slots() if write_ids[slot] == write_id
        ]
        partitioned = self._deal(
            self._stored(old_layout, moved_slots).drop("write", "shard", "slot_start"),
            new_layout,
            moved_slots,
        )
        return self._commit(
            partitioned.sortWithinPartitions("shard", "virtual_slot", "slot_rank"),
            new_layout,
            write_id,
        )

    def read(self, shard: int | None = None, version: int | None = None) -> DataFrame:
        """Read one shard or all shards, adding `shard`, the zero-based `position` within it, and `virtual_slot`."""
        layout = self.slot_map(version)
        records = self._stored(
            layout,
            [
                slot
                for slot in layout.filled_slots()
                if shard in (None, layout.owners[slot])
            ],
        )
        position = (col("slot_start") + col("slot_rank")).alias("position")
        return records.select(
            *map(column, StructType.fromJson(layout.schema).names),
            "shard",
            position,
            "virtual_slot",
        )

    def _deal(self, records: DataFrame, layout: SlotMap, slots: list[int]) -> DataFrame:
        """Add `shard` to the records in `slots` and repartition them into size-balanced ranges of consecutive slots."""
        *byte_offsets, total_bytes = itertools.accumulate(
            (layout.sizes[slot] for slot in slots), initial=0
        )
        num_tasks = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(total_bytes / BYTES_PER_TASK),
        )
        num_tasks = min(num_tasks, len(slots)) or 1
        slot_assignments = create_local_df(
            self.spark,
            "virtual_slot int, shard int, task int",
            virtual_slot=slots,
            shard=[layout.owners[slot] for slot in slots],
            task=[offset * num_tasks // total_bytes for offset in byte_offsets],
        )
        return records.join(
            broadcast(slot_assignments), "virtual_slot"
        ).repartitionById(num_tasks, "task")

    def _commit(self, records: DataFrame, layout: SlotMap, write_id: str) -> SlotMap:
        write_parquet(
            records.drop("task"), f"{self._records}/write={write_id}", ["shard"]
        )
        self._maps.publish(layout.version, asdict(layout))
        return layout

    def _stored(self, layout: SlotMap, slots: list[int]) -> DataFrame:
        """Read the records in `slots` from the partitions listed in the slot map, adding each slot's `slot_start`."""
        slot_starts = {}
        shard_row_counts = [0] * layout.shards
        for slot, (owner, row_count) in enumerate(
            zip(layout.owners, layout.rows, strict=True)
        ):
            slot_starts[slot], shard_row_counts[owner] = (
                shard_row_counts[owner],
                shard_row_counts[owner] + row_count,
            )
        slot_locations = create_local_df(
            self.spark,
            "virtual_slot int, write string, shard int, slot_start long",
            virtual_slot=slots,
            write=[layout.writes[slot] for slot in slots],
            shard=[layout.owners[slot] for slot in slots],
            slot_start=[slot_starts[slot] for slot in slots],
        )
        metadata_schema = StructType.fromDDL(
            "virtual_slot int, slot_rank int, write string, shard int"
        )
        schema = StructType([*StructType.fromJson(layout.schema), *metadata_schema])
        partition_paths = {
            f"{self._records}/write={layout.writes[slot]}/shard={layout.owners[slot]}"
            for slot in slots
        }
        reader = self.spark.read.schema(schema).option("basePath", self._records)
        records = (
            reader.parquet(*sorted(partition_paths))
            if partition_paths
            else create_empty_df(self.spark, schema)
        )
        return records.join(
            broadcast(slot_locations), ["virtual_slot", "write", "shard"]
        )
