"""Run the pending extracts of all stores in a fleet as a single job that writes to a shared pool.

Run separately, a thousand stores would scan each source a thousand times and duplicate shared records, such as the
capital's. Here the number of scans is independent of the number of stores, and shared records are stored only once.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    current_timestamp,
    explode,
    get,
    lit,
    sort_array,
    when,
)

from recorte.datasets import DATASETS, Dataset
from recorte.frames import rename_conflicting_columns, union_all
from recorte.functions.bits import has_bit, bit_mask
from recorte.functions.names import cell_path
from recorte.jobs.extract import add_extract_columns
from recorte.operators import presence
from recorte.operators.coverage import MISSING_CODES_COLUMN
from recorte.operators.periods import census, collect_time_axes
from recorte.operators.presence import Axes
from recorte.operators.skew import join_lookup
from recorte.operators.slices import CELL_KEY
from recorte.plans.fleet import (
    sort_axes_for_bounds,
    compute_member_presence,
    find_pending_cells,
)
from recorte.plans.outcomes import BATCH_WORD_KEY, WRITTEN, predict_run_outcomes
from recorte.sinks.pool import (
    CELLS,
    FLEET_CELL_KEY,
    SLICE_KEY,
    PIECES,
    PROBLEMS,
    Pool,
    PoolRun,
    get_latest_entries,
    filter_by_slices,
)
from recorte.sinks.store import RUN_COLUMN
from recorte.sources.tables import Sources
from recorte.stores.fleet import explode_store_members, get_valid_stores
from recorte.workspace import run_concurrently, materialize


def extract_stores(
    sources: Sources, stores: DataFrame, files: DataFrame, pool: Pool
) -> DataFrame:
    """Extract the pending cells of all valid `stores`, using each store's municipality list, bounds and coverage mode.

    A cell is pending if its store has overwrite enabled, or if it is neither in the store's `files` nor in the pool
    with its batch's current codes. Returns each pending cell with its `outcome` from `predict_run_outcomes`. Written
    cells also have their missing codes and the row count (`linhas`) read back from the pool. Every invalid or failed
    store is recorded in the pool's problem log with the reason.
    """
    source_counts = materialize(sources.each(census))
    chronological_axes = collect_time_axes(source_counts)
    axes = sort_axes_for_bounds(chronological_axes)
    members = materialize(
        compute_member_presence(stores, axes, source_counts).drop("totals")
    )
    existing_paths = (
        files.select("id_acervo", "arquivo")
        .union(_get_pooled_paths(stores, pool))
        .distinct()
    )
    cells, problems = predict_run_outcomes(
        stores,
        find_pending_cells(stores, existing_paths, axes),
        members,
        chronological_axes,
    )
    is_written = col("outcome") == WRITTEN

    existing_slices = get_latest_entries(pool.log(PIECES), SLICE_KEY)
    run = PoolRun(pool)
    required_slices = materialize(
        _get_required_pieces(stores, cells.filter(is_written), members, axes).join(
            existing_slices, SLICE_KEY, "left"
        )
    )
    needs_write = col("afresh") | (coalesce("linhas", lit(0)) == 0)
    due = required_slices.filter(needs_write).select(*SLICE_KEY)
    row_counts = run_concurrently(
        sources.spark,
        [
            partial(_write_dataset_to_pool, sources, dataset, due, run)
            for dataset in DATASETS
        ],
    )
    written_slices = materialize(
        due.join(union_all(row_counts), SLICE_KEY, "left").fillna(0, "linhas")
    )

    active_slices = (
        required_slices.filter(~needs_write)
        .select(*SLICE_KEY, "linhas")
        .unionByName(written_slices)
    )
    pool_presence = presence.with_presence(
        members.drop("present", "absent"),
        presence.build_presence_bitmaps(active_slices, axes),
    )
    batches = pool_presence.groupBy(*BATCH_WORD_KEY).agg(
        presence.sum_rows_by_bit(axes).alias("rows"),
        sort_array(collect_list("id_municipio")).alias("municipios"),
    )
    log_columns = {
        "linhas": when(is_written, get("rows", col("bit"))),
        MISSING_CODES_COLUMN: when(is_written, col(MISSING_CODES_COLUMN)),
    }
    cells = materialize(
        cells.join(batches, BATCH_WORD_KEY)
        .withColumns(log_columns)
        .drop("rows", "word", "bit")
    )
    cell_entries = cells.filter(is_written).withColumn(
        "timestamp_utc", current_timestamp()
    )
    run.commit({CELLS: cell_entries, PIECES: written_slices, PROBLEMS: problems})
    return cells.select(*FLEET_CELL_KEY, "outcome", "linhas", MISSING_CODES_COLUMN)


def _get_pooled_paths(stores: DataFrame, pool: Pool) -> DataFrame:
    """Return the store-relative path of each pooled cell whose batch membership is unchanged."""
    by_batch = explode_store_members(get_valid_stores(stores)).groupBy(
        "id_acervo", "lote"
    )
    batches = by_batch.agg(sort_array(collect_list("id_municipio")).alias("municipios"))
    return (
        pool.cells()
        .join(batches, batches.columns, "left_semi")
        .select("id_acervo", cell_path())
    )


def _get_required_pieces(
    stores: DataFrame, written_cells: DataFrame, members: DataFrame, axes: Axes
) -> DataFrame:
    """Return the distinct slices of `written_cells`. `afresh` flags those needed by a store with overwrite enabled."""
    batches = written_cells.groupBy(*BATCH_WORD_KEY).agg(
        bit_or(bit_mask(col("bit"))).alias("wanted")
    )
    batches = join_lookup(
        batches, stores.select("id_acervo", "sobrescrever"), ["id_acervo"]
    )
    overwrite_mask = bit_or(
        when(col("sobrescrever"), col("wanted")).otherwise(0)
    ).alias("afresh")
    by_municipality = members.join(batches, BATCH_WORD_KEY).groupBy(
        *presence.BITMAP_KEY
    )
    bitmaps = by_municipality.agg(bit_or("wanted").alias("wanted"), overwrite_mask)
    period_index = col("step")
    return bitmaps.withColumn(
        "step", explode(presence.bitmap_to_period_indices("wanted"))
    ).select(
        "tipo",
        presence.axis_labels(axes)[period_index].alias("periodo"),
        "id_municipio",
        has_bit("afresh", period_index % presence.PERIODS_PER_WORD).alias("afresh"),
    )


def _write_dataset_to_pool(
    sources: Sources, dataset: Dataset, due: DataFrame, run: PoolRun
) -> DataFrame:
    """Write a dataset's pending slices (`due`) and return their row counts (`linhas`), read back from the new files."""
    slices = due.filter(col("tipo") == dataset.tipo).drop("tipo")
    periods = slices.agg(collect_set("periodo")).first()[0]
    source = rename_conflicting_columns(
        sources.covering(dataset.table, periods), [RUN_COLUMN, *CELL_KEY]
    ).filter(dataset.grain.among(periods))
    records = filter_by_slices(
        source.withColumn("periodo", dataset.grain.label()), slices
    )
    return census(
        run.write_records(
            dataset, add_extract_columns(sources, dataset, records, periods)
        ),
        dataset,
    ).drop("ordinal")
