"""Record the digests of files' byte ranges (a seal) so that corruption in a replica can be located and repaired.

    _seal/<edition>.json
    <edition>/ranges/    the range digests of each file, one row per chunk (`stretch`)
    <edition>/files/     the length of each file and the Merkle root of its digests

A whole-file checksum runs in a single task and cannot show where a file differs. Here a file's chunks are hashed in
parallel, the corrupt ranges are identified, and only those ranges are fetched from the original.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    equal_null,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from recorte.errors import SettingsError, StoreError
from recorte.functions import merkle
from recorte.sinks.editions import EditionStore
from recorte.sinks.parquet import write_parquet
from recorte.stores.replicas import Files
from recorte.workspace import materialize

DEFAULT_RANGE_BYTES = 1 << 20
# The number of ranges per chunk is the largest power of two within both limits, with a minimum of one.
STRETCH_BYTES, DIGESTS_PER_ROW = 8 << 20, 1024


class Seal:
    """The latest range digests and Merkle roots published under `root`, used to verify and repair replicas."""

    def __init__(self, spark: SparkSession, root: str):
        editions = EditionStore(spark, root, "seal")
        metadata = editions.description()
        self.key = metadata["key"]
        self.range_bytes = metadata["range_bytes"]
        self._stretch_bytes = metadata["stretch_bytes"]
        self.files = spark.read.parquet(f"{editions.root}/{metadata['folder']}/files")
        self._ranges = spark.read.parquet(
            f"{editions.root}/{metadata['folder']}/ranges"
        )

    @classmethod
    def create(
        cls, original: Files, root: str, range_bytes: int = DEFAULT_RANGE_BYTES
    ) -> "Seal":
        """Publish a seal with each file's `length`, a digest per `range_bytes` bytes, and its Merkle `root` in hex."""
        if range_bytes < 1:
            raise SettingsError(
                f"A range must have at least one byte, not {range_bytes}."
            )
        spark = original.rows.sparkSession
        key = list(original.key)
        max_ranges_per_chunk = min(
            max(STRETCH_BYTES // range_bytes, 1), DIGESTS_PER_ROW
        )
        stretch_bytes = range_bytes << max_ranges_per_chunk.bit_length() - 1
        editions = EditionStore(spark, root, "seal")
        version, folder_name = editions.draft()
        folder = f"{editions.root}/{folder_name}"
        write_parquet(
            _compute_range_digests(original, stretch_bytes, range_bytes),
            f"{folder}/ranges",
        )
        write_parquet(
            _compute_merkle_roots(spark.read.parquet(f"{folder}/ranges"), key),
            f"{folder}/files",
        )
        sizes = {"range_bytes": range_bytes, "stretch_bytes": stretch_bytes}
        editions.publish(version, {"folder": folder_name, "key": key, **sizes})
        return cls(spark, root)

    def damage(self, replica: Files) -> DataFrame:
        """Return each one-based `range` that differs between `replica` and the seal, or exists in only one of them.

        `bytes` is the size of that range in the original. The original files do not need to be available.
        """
        replica_digests = _compute_range_digests(
            replica, self._stretch_bytes, self.range_bytes
        ).drop("length")
        joined = self._ranges.join(
            replica_digests.withColumnRenamed("digests", "found"),
            [*self.key, "stretch"],
            "full",
        )
        digest_matches = zip_with(
            *(coalesce(name, array()) for name in ("digests", "found")), equal_null
        )
        first_range = col("stretch") * (self._stretch_bytes // self.range_bytes) + 1
        corrupt_range = explode(
            array_compact(
                transform(
                    digest_matches,
                    lambda is_match, index: when(~is_match, first_range + index),
                )
            )
        )
        remaining_bytes = greatest(
            col("length") - (col("range") - 1) * self.range_bytes, lit(0)
        )
        range_size = least(remaining_bytes, lit(self.range_bytes)).alias("bytes")
        return joined.withColumn("range", corrupt_range).select(
            *self.key, "range", range_size
        )

    def mismatches(self, replica: Files) -> DataFrame:
        """Return the files whose Merkle root in `replica` differs from the seal, including missing and extra files."""
        replica_roots = _compute_merkle_roots(
            materialize(
                _compute_range_digests(replica, self._stretch_bytes, self.range_bytes)
            ),
            self.key,
        )
        joined = self.files.join(
            replica_roots.select(*self.key, col("root").alias("found")),
            self.key,
            "full",
        )
        return joined.filter(~equal_null("root", "found")).select(*self.key)

    def mend(
        self, replica: Files, corrupt_ranges: DataFrame, original: Files, target: str
    ) -> Files:
        """Write a repaired copy of `replica` to `target`, taking only the persisted `corrupt_ranges` from `original`.

        Extra bytes and extra files are dropped, and `replica` is not modified. If a fetched range has also changed in
        the original, the job fails before that range is written. The output is then verified against the Merkle roots.
        """
        chunk_size = self._stretch_bytes
        chunk_key = [*self.key, "stretch"]
        missing_files = self.files.select(*self.key).join(
            replica.rows, self.key, "left_anti"
        )
        files_to_repair = materialize(
            corrupt_ranges.select(*self.key).union(missing_files).distinct()
        )
        intact_files = self.files.select(*self.key).join(
            files_to_repair, self.key, "left_anti"
        )

        range_index = col("range") - 1
        ranges_per_chunk = chunk_size // self.range_bytes
        ranges_to_fetch = corrupt_ranges.filter("bytes > 0").withColumn(
            "stretch", call_function("div", range_index, lit(ranges_per_chunk))
        )
        requested = ranges_to_fetch.groupBy(*chunk_key).agg(
            collect_list((range_index % ranges_per_chunk).cast("int")).alias("places")
        )
        chunks = (
            self._ranges.join(files_to_repair, self.key, "left_semi")
            .join(
                replica.only(files_to_repair).stretches(chunk_size).drop("length"),
                chunk_key,
                "left",
            )
            .join(
                original.only(files_to_repair).fetch(
                    requested, chunk_size, self.range_bytes
                ),
                chunk_key,
                "left",
            )
        )
        repaired = replica.only(intact_files).copy_with(
            chunks.select(*chunk_key, self._patched().alias("bytes")), target
        )
        if mismatched := self.mismatches(repaired).take(1):
            raise StoreError(
                f"The mended replica does not match its seal at {mismatched[0].asDict()}."
            )
        return repaired

    def _patched(self) -> Column:
        """Reconstruct a chunk by applying `patches` to the replica's `bytes` at the range indexes in `places`."""
        error_message = concat_ws(
            " ", lit("The original no longer matches its seal:"), *self.key
        )

        def restore_range(entry: Column, range_index: Column) -> Column:
            patch_position = coalesce(
                array_position("places", range_index), lit(0)
            ).cast("int")
            patch = get("patches", patch_position - 1)
            verified_patch = when(
                merkle.digest(patch) == entry["digests"], patch
            ).otherwise(raise_error(error_message))
            return when(patch_position > 0, verified_patch).when(
                entry["digests"].isNotNull(), entry["own"]
            )

        replica_ranges = merkle.cut(
            coalesce("bytes", lit(b"")), self.range_bytes
        ).alias("own")
        return merkle.joined(
            transform(arrays_zip("digests", replica_ranges), restore_range)
        )


def _compute_range_digests(
    files: Files, stretch_bytes: int, range_bytes: int
) -> DataFrame:
    digests = transform(merkle.cut(col("bytes"), range_bytes), merkle.digest).alias(
        "digests"
    )
    return files.stretches(stretch_bytes).select(
        *files.key, "length", "stretch", digests
    )


def _compute_merkle_roots(range_digests: DataFrame, key: list[str]) -> DataFrame:
    """Return each file's `length` and Merkle `root`, computed from the persisted digests of its chunks.

    Aggregates level by level so that no group holds more than `DIGESTS_PER_ROW` digests.
    """
    max_index = range_digests.agg(F.max("stretch")).first()[0]
    nodes = range_digests.select(
        *key, "length", "stretch", merkle.merkle_root(col("digests")).alias("top")
    )
    while max_index:
        max_index //= DIGESTS_PER_ROW
        by_parent = nodes.groupBy(
            *key, "length", expr(f"stretch div {DIGESTS_PER_ROW}").alias("parent")
        )
        children = by_parent.agg(
            sort_array(collect_list(struct("stretch", "top"))).alias("children")
        )
        subtree_root = merkle.merkle_root(col("children.top")).alias("top")
        nodes = children.select(
            *key, "length", col("parent").alias("stretch"), subtree_root
        )
    return nodes.select(*key, "length", lower(F.hex("top")).alias("root"))
