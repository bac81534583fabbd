"""Ridge regression on numeric and categorical features, fitted from one aggregation and applied as a column expression.

MLlib could fit this too, but creating a vector object per row is several times as expensive on the largest table.
"""

import itertools
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, map_from_arrays, posexplode

INTERCEPT, TARGET = "intercept", "target"


def _compute_cross_products(
    df: DataFrame,
    numeric_cols: Mapping[str, Column],
    categorical_cols: Mapping[str, Column],
) -> dict[tuple, float]:
    """Return the sum of products for each pair of terms. A term is (name, level), with an empty level if numeric."""
    pairs = list(itertools.combinations_with_replacement(sorted(numeric_cols), 2))
    group_sums = (
        df.select(
            *(
                value.alias(name)
                for name, value in (numeric_cols | categorical_cols).items()
            )
        )
        .groupBy(*categorical_cols)
        .agg(
            array(*(F.sum(col(left) * col(right)) for left, right in pairs)).alias(
                "sums"
            )
        )
    )
    # Within a group, the indicator for the group's own level is always 1, so it can reuse the intercept's sums.
    names = [*numeric_cols, *categorical_cols]
    value_names = [name if name in numeric_cols else INTERCEPT for name in names]
    pair_index = lit(
        [
            [pairs.index(tuple(sorted((left, right)))) for right in value_names]
            for left in value_names
        ]
    )
    levels = array(*(lit("") if name in numeric_cols else col(name) for name in names))
    products = (
        group_sums.select(
            "sums", levels.alias("levels"), posexplode(levels).alias("one", "one_level")
        )
        .select("*", posexplode("levels").alias("other", "other_level"))
        .filter(col("one") <= col("other"))
        .groupBy("one", "one_level", "other", "other_level")
        .agg(F.sum(col("sums")[pair_index[col("one")][col("other")]]))
    )
    return {
        ((names[i], level_i), (names[j], level_j)): total
        for i, level_i, j, level_j, total in products.collect()
    }


def fit_ridge(
    df: DataFrame,
    target: Column,
    numeric_cols: Mapping[str, Column],
    categorical_cols: Mapping[str, Column],
    penalty: float,
) -> Column | None:
    """Fit a ridge regression and return a column expression that predicts `target`, or None if `df` is empty.

    Inputs must be non-null. Each categorical feature must have a small, fixed set of string levels, since each level
    gets a coefficient. Unseen levels contribute 0. Every coefficient except the intercept is shrunk towards 0 with an
    L2 strength of `penalty` pseudo-observations.
    """
    numeric_cols = {INTERCEPT: lit(1.0), **numeric_cols}
    products = _compute_cross_products(
        df, {**numeric_cols, TARGET: target}, dict(categorical_cols)
    )
    if not products:
        return None
    terms = sorted({term for term, _ in products if term[0] != TARGET})
    term_index = {term: index for index, term in enumerate([*terms, (TARGET, "")])}
    gram = np.zeros((len(term_index), len(term_index)))
    for (left, right), total in products.items():
        gram[term_index[left], term_index[right]] = gram[
            term_index[right], term_index[left]
        ] = total
    shrinkage = np.diag([0.0 if name == INTERCEPT else penalty for name, _ in terms])
    weights = dict(
        zip(
            terms,
            np.linalg.solve(gram[:-1, :-1] + shrinkage, gram[:-1, -1]).tolist(),
            strict=True,
        )
    )

    prediction = sum(value * weights[name, ""] for name, value in numeric_cols.items())
    for name, level_col in categorical_cols.items():
        effects = {
            level: weight
            for (feature, level), weight in weights.items()
            if feature == name
        }
        effect_by_level = map_from_arrays(
            lit(list(effects)), lit(list(effects.values()))
        )
        prediction += coalesce(effect_by_level[level_col], lit(0))
    return prediction
