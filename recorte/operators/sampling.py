"""Exact, deterministic stratified sampling for rows without a primary key."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from recorte.frames import column
from recorte.operators.ranking import with_position
from recorte.operators.skew import join_lookup, join_materialized
from recorte.workspace import materialize, spread

# Number of standard deviations by which a stratum's candidate count should exceed its target sample size.
SAFETY_MARGIN = 8
CANDIDATES_PER_RANGE = 100_000
COPIES_PER_TASK = 100_000
DIGEST_COLUMNS = ["digest_low", "digest_high"]


def _with_digest(rows: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Pack each row into a `row` struct, with its `stratum` and a hash wide enough to serve as a surrogate key."""
    # The hash function skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in rows.columns for expr in (column(name), column(name).isNull())
    ]
    digest_cols = [
        xxhash64(lit(digest_name), *hash_inputs).alias(digest_name)
        for digest_name in DIGEST_COLUMNS
    ]
    stratum = struct(*map(column, strata)).alias("stratum")
    return rows.select(
        struct(*map(column, rows.columns)).alias("row"), stratum, *digest_cols
    )


def _assign_sampling_keys(rows: DataFrame, seed: int) -> DataFrame:
    """Return each row's stratum and digest with `ticket`, a deterministic pseudorandom sort key between 0 and 1.

    Duplicates are numbered so that each gets its own key. Heavily duplicated rows are split across tasks in chunks.
    """
    counts_df = rows.groupBy("stratum", *DIGEST_COLUMNS).agg(count("*").alias("copies"))
    num_copies = col("copies")
    chunk_start = col("first")
    single_chunk_df = counts_df.filter(num_copies <= COPIES_PER_TASK).withColumn(
        "first", lit(1).cast("long")
    )
    multi_chunk_df = counts_df.filter(num_copies > COPIES_PER_TASK)
    multi_chunk_df = multi_chunk_df.withColumn(
        "first", explode(sequence(lit(1), num_copies, lit(COPIES_PER_TASK)))
    )
    return (
        single_chunk_df.unionByName(spread(multi_chunk_df, *DIGEST_COLUMNS, "first"))
        .withColumn(
            "copy",
            explode(
                sequence(
                    chunk_start, least(num_copies, chunk_start + COPIES_PER_TASK - 1)
                )
            ),
        )
        .select(
            "stratum",
            *DIGEST_COLUMNS,
            (xxhash64(lit(seed), *DIGEST_COLUMNS, "copy") / 2.0**64 + 0.5).alias(
                "ticket"
            ),
        )
    )


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / `one_in`) of the n rows in each stratum, without replacement, and add their sampling `weight`.

    Null is a valid stratum value. The rows with the lowest sampling keys are selected, so the result does not depend
    on row order or partitioning. As in Meng (2013), only the few candidates with a key below a threshold are ranked.
    If a stratum has too few candidates, the margin is widened, so the sample size is always exact. Sampling runs on
    digests, so only the selected rows are shuffled with all their columns.
    """
    rows = _with_digest(rows, strata)
    sizes_df = materialize(
        rows.groupBy("stratum")
        .count()
        .withColumn("places", ceil(col("count") / one_in))
    )
    keys_df = join_materialized(
        _assign_sampling_keys(rows, seed), sizes_df, ["stratum"]
    )
    expected_rank = col("ticket") * col("count")
    target_size = sizes_df.agg(F.sum("places")).first()[0] or 0

    for margin in itertools.count(SAFETY_MARGIN, SAFETY_MARGIN):
        candidates_df = materialize(
            keys_df.filter(expected_rank <= F.pow(sqrt("places") + margin / 2, 2))
        )
        bucket = floor(expected_rank / CANDIDATES_PER_RANGE)
        ranked_df = with_position(
            candidates_df, ["stratum"], ["ticket", *DIGEST_COLUMNS], bucket
        )
        sample_df = materialize(ranked_df.filter(col("position") <= col("places")))
        if sample_df.count() == target_size:
            break

    weight = F.max(col("count") / col("places")).alias("weight")
    sampled_digests_df = sample_df.groupBy(*DIGEST_COLUMNS).agg(
        weight, count("*").alias("draws")
    )
    sampled_rows_df = (
        join_lookup(rows, sampled_digests_df, DIGEST_COLUMNS)
        .select("row", "weight", "draws")
        .distinct()
    )
    return sampled_rows_df.withColumn(
        "draw", explode(sequence(lit(1), "draws"))
    ).select("row.*", "weight")
