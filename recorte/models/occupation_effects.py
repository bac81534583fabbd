"""Estimate occupation effects in a yearly two-way fixed effects regression of log pay on place and occupation.

Place effects are partialled out of the normal equations (Frisch and Waugh, 1933). The reduced system has one equation
per occupation regardless of the number of places and employment links, and is a sum over places. Tasks compute partial
sums over buckets of places and the system is solved directly, so the number of Spark jobs stays small and constant
however sparsely the places are connected.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    min_by,
    pmod,
    sort_array,
    stack,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recorte.errors import SourceError
from recorte.operators.graph import connected_components, label_components
from recorte.operators.skew import join_lookup
from recorte.workspace import broadcast_if_small, materialize, spread

# The official list has under 3,000 occupations. At this limit, the normal equations take 128 MB.
MAX_DIRECT_OCCUPATIONS = 4096
PAIRS_PER_TASK, PLACES_AT_ONCE = 1_000_000, 512
TOLERANCE, MAX_STEPS = 1e-12, 5_000
# Each year has its own range of node IDs, with places numbered before occupations.
FIRST_OCCUPATION = 10**7
NODES_PER_YEAR = 2 * 10**7
SOLUTION_SCHEMA = pa.schema(
    {
        "ano": pa.int32(),
        "occupation": pa.int32(),
        "jobs": pa.float64(),
        "total": pa.float64(),
        "effect": pa.float64(),
    }
)
# Indices of the columns after an equation's coefficients: its right-hand side and its occupation's jobs and total log pay.
SIDE, JOBS, TOTAL = -3, -2, -1


def fit_occupation_effects(pairs: DataFrame) -> pa.Table:
    """Return the `effect` of each `ano` and `occupation` in the year's largest connected component, and its `mean`.

    `pairs` must be materialized, with the `jobs` and `total` log pay per `ano`, `place` and `occupation`. `mean` is the
    component's mean log pay, and the effects are centred to a job-weighted mean of 0. Ties between components with
    equal jobs are broken by the smallest place. If any year has too many occupations for its equations to fit in
    memory, the same effects are computed by the conjugate gradient method, at the cost of one Spark job per iteration.
    """
    year_stats = (
        pairs.groupBy("ano")
        .agg(F.count("*"), sort_array(collect_set("occupation")))
        .collect()
    )
    if all(len(codes) <= MAX_DIRECT_OCCUPATIONS for *_, codes in year_stats):
        num_buckets = math.ceil(
            max((count for _, count, _ in year_stats), default=1) / PAIRS_PER_TASK
        )
        solution = _solve_directly(
            pairs,
            {year: np.array(codes, np.int32) for year, _, codes in year_stats},
            num_buckets,
        )
    else:
        solution = _solve_conjugate_gradient(pairs)
    year, _, jobs, total, effect = (values.to_numpy() for values in solution.columns)
    year = np.unique(year, return_inverse=True)[1]
    centred = {
        "effect": effect - _ratio_by_year(year, jobs * effect, jobs),
        "mean": _ratio_by_year(year, total, jobs),
    }
    return pa.table(
        {"ano": solution["ano"], "occupation": solution["occupation"], **centred}
    )


def _ratio_by_year(
    year_idx: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Return sum(numerator) / sum(denominator) over each row's year, or 0 where the denominator sums to 0."""
    numerator = np.bincount(year_idx, numerator)
    denominator = np.bincount(year_idx, denominator)
    return np.divide(
        numerator, denominator, out=np.zeros(len(denominator)), where=denominator != 0
    )[year_idx]


def _solve_directly(
    pairs: DataFrame, occupations_by_year: Mapping[int, np.ndarray], num_buckets: int
) -> pa.Table:
    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return _build_normal_equations(
            bucket, occupations_by_year[bucket["ano"][0].as_py()]
        )

    def solve(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _solve_year(key[0].as_py(), occupations_by_year[key[0].as_py()], batches)

    bucketed = spread(
        pairs.withColumn("share", pmod(F.hash("place"), lit(num_buckets))),
        "ano",
        "share",
    )
    equations = bucketed.groupBy("ano", "share").applyInArrow(
        aggregate_bucket, "ano int, row long, place long, terms binary"
    )
    return (
        spread(equations, "ano")
        .groupBy("ano")
        .applyInArrow(solve, from_arrow_schema(SOLUTION_SCHEMA))
        .toArrow()
    )


def _build_normal_equations(pairs: pa.Table, codes: np.ndarray) -> pa.Table:
    """Return one bucket's contribution to each occupation's equation, and its smallest `place` with that occupation.

    `pairs` must contain all of the year's rows for each place in the bucket.
    """
    place, code, jobs, total = (
        pairs[name].to_numpy() for name in ("place", "occupation", "jobs", "total")
    )
    place_idx = np.unique(place, return_inverse=True)[1]
    row = np.searchsorted(codes, code)
    size = len(codes)
    place_jobs = np.bincount(place_idx, jobs)[place_idx]
    terms = np.zeros((size, size + 3))
    for start in range(0, place_idx.max() + 1, PLACES_AT_ONCE):
        in_block = place_idx // PLACES_AT_ONCE == start // PLACES_AT_ONCE
        block = np.zeros((PLACES_AT_ONCE, size))
        block[place_idx[in_block] - start, row[in_block]] = jobs[in_block] / np.sqrt(
            place_jobs[in_block]
        )
        terms[:, :size] -= block.T @ block
    demeaned_total = (
        total - jobs * np.bincount(place_idx, total)[place_idx] / place_jobs
    )
    terms[:, SIDE:] = np.transpose(
        [np.bincount(row, values, size) for values in (demeaned_total, jobs, total)]
    )
    min_place = np.full(size, FIRST_OCCUPATION)
    np.minimum.at(min_place, row, place)
    rows = np.unique(row)
    year = pa.repeat(pairs["ano"][0], len(rows))
    return pa.table(
        {
            "ano": year,
            "row": rows,
            "place": min_place[rows],
            "terms": [terms[i].tobytes() for i in rows],
        }
    )


def _solve_year(
    year: int, codes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    size = len(codes)
    terms = np.zeros((size, size + 3))
    min_place = np.full(size, FIRST_OCCUPATION)
    for batch in batches:
        np.minimum.at(min_place, batch["row"].to_numpy(), batch["place"].to_numpy())
        for row, partial_terms in zip(
            batch["row"].to_pylist(), batch["terms"], strict=True
        ):
            terms[row] += np.frombuffer(partial_terms.as_buffer())
    component = label_components(*np.nonzero(np.triu(terms[:, :size] != 0)), size)
    representative = np.lexsort(
        [min_place, -np.bincount(component, terms[:, JOBS])[component]]
    )[0]
    rows = np.flatnonzero(component == component[representative])

    # Effects are identified only up to a constant, so each equation's coefficients sum to 0 and one effect is fixed at 0.
    matrix = terms[np.ix_(rows, rows)]
    np.fill_diagonal(matrix, 0)
    np.fill_diagonal(matrix, -matrix.sum(axis=1))
    reference = terms[rows, JOBS].argmax()
    matrix[reference, reference] += terms[rows[reference], JOBS]
    effects = np.linalg.solve(matrix, terms[rows, SIDE])
    return pa.record_batch(
        [
            [year] * len(rows),
            codes[rows],
            terms[rows, JOBS],
            terms[rows, TOTAL],
            effects,
        ],
        SOLUTION_SCHEMA,
    )


def _filter_largest_components(pairs: DataFrame) -> DataFrame:
    """Return the pairs in each year's connected component with the most jobs, as place-to-occupation edges."""
    year_offset = col("ano").cast("long") * NODES_PER_YEAR
    pairs = pairs.withColumns(
        {
            "src": year_offset + col("place"),
            "dst": year_offset + FIRST_OCCUPATION + col("occupation"),
        }
    )
    labelled = join_lookup(
        pairs, connected_components(pairs).toDF("src", "component"), ["src"]
    )
    sizes = labelled.groupBy("ano", "component").agg(F.sum("jobs").alias("jobs"))
    largest = sizes.groupBy("ano").agg(
        min_by("component", struct(-col("jobs"), "component")).alias("component")
    )
    return labelled.where(
        col("component").isin([row.component for row in largest.collect()])
    )


def _solve_conjugate_gradient(pairs: DataFrame) -> pa.Table:
    """Solve the full normal equations by conjugate gradients, updating all years in each pass over the pairs."""
    symmetric_edges = stack(lit(2), "src", "dst", "dst", "src").alias(
        "node", "neighbour"
    )
    edges = materialize(
        _filter_largest_components(pairs).select(symmetric_edges, "jobs", "total")
    )
    node_sums = (
        edges.groupBy("node")
        .agg(F.sum("jobs").cast("double"), F.sum("total"))
        .toArrow()
        .sort_by("node")
    )
    nodes, jobs, totals = (column.to_numpy() for column in node_sums.columns)
    years, codes = np.divmod(nodes, NODES_PER_YEAR)
    year_idx = np.unique(years, return_inverse=True)[1]

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        vector = edges.sparkSession.createDataFrame(
            pa.table({"neighbour": nodes, "value": values})
        )
        by_node = edges.join(
            broadcast_if_small(vector, len(nodes)), "neighbour"
        ).groupBy("node")
        return (
            by_node.agg(F.sum(col("jobs") * col("value")))
            .toArrow()
            .sort_by("node")[1]
            .to_numpy()
        )

    preconditioner = np.where(np.diff(year_idx, append=-1) == 0, 1 / jobs, 0)
    effects = np.zeros(len(nodes))
    residual = totals - jobs * _ratio_by_year(year_idx, totals, jobs)
    direction = preconditioner * residual
    threshold = TOLERANCE * np.abs(totals / jobs).max()
    for _ in range(MAX_STEPS):
        if not (is_unconverged := np.abs(preconditioner * residual) > threshold).any():
            solution = years, codes - FIRST_OCCUPATION, jobs, totals, effects
            return pa.table(
                [values[codes >= FIRST_OCCUPATION] for values in solution],
                schema=SOLUTION_SCHEMA,
            )
        direction *= np.isin(year_idx, year_idx[is_unconverged])
        residual_sq = preconditioner * residual**2
        matvec = jobs * direction + sum_neighbours(direction)
        step_size = _ratio_by_year(year_idx, residual_sq, direction * matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        direction = (
            preconditioner * residual
            + _ratio_by_year(year_idx, preconditioner * residual**2, residual_sq)
            * direction
        )
    raise SourceError(
        f"The effects of the occupations did not settle in {MAX_STEPS} steps."
    )
