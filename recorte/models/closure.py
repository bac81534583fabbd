"""Predict which active establishments will close by the next snapshot."""

import itertools
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count_if,
    create_map,
    datediff,
    lead,
    lit,
    log10,
    log1p,
    when,
)

from recorte.datasets import REGISTRY
from recorte.frames import create_empty_df, all_not_null
from recorte.functions.codes import (
    positive_amount_or_null,
    division,
    is_active_establishment,
)
from recorte.operators.enrichment import COMPANY_KEY, TAX_KEY
from recorte.operators.periods import collect_time_axis
from recorte.operators.skew import hot_key_condition, salted_join
from recorte.registry.demography import DAYS_PER_YEAR, UNKNOWN_OPENING_DATE
from recorte.registry.tax import regime_at_snapshot, build_regime_intervals
from recorte.workspace import materialize

NUMERIC_FEATURES = ["log_age", "log_capital"]
CATEGORICAL_FEATURES = [
    "role",
    "division",
    "porte",
    "natureza_juridica",
    "regime",
    "age_unknown",
    "capital_unknown",
]
NUM_HASH_FEATURES = 4096
TYPICAL_LOG_AGE, TYPICAL_LOG_CAPITAL = 1.5, 4.5
# L2 penalty, divided by the training set size so that it acts as a fixed prior. It shrinks rare categories the most.
PRIOR_WEIGHT = 10.0


def predict_closure_risk(
    establishments: DataFrame, companies: DataFrame, tax_regimes: DataFrame
) -> DataFrame:
    """Return the closure `risk` and `stopped` label of each establishment active at the second latest snapshot.

    `stopped` is true if the establishment is listed as not active at the next snapshot, and null if it is not listed.
    A logistic regression is trained on the earlier pairs of snapshots. Features are computed as of each snapshot to
    prevent data leakage. With fewer than three snapshots there is no training data, and the result is empty.
    """
    snapshots = collect_time_axis(establishments, REGISTRY)
    if len(snapshots) < 3:
        return create_empty_df(
            establishments.sparkSession, "cnpj string, risk double, stopped boolean"
        )
    samples = _with_closure_label(establishments, snapshots)
    is_hot_key = hot_key_condition(establishments, TAX_KEY)
    samples = salted_join(
        samples,
        _build_company_profiles(companies, snapshots[:-1]),
        COMPANY_KEY,
        "left",
        is_hot_key,
    )
    samples = salted_join(
        samples,
        build_regime_intervals(tax_regimes, snapshots[:-1]),
        TAX_KEY,
        "left",
        is_hot_key,
    )
    samples = materialize(_with_derived_features(samples))
    is_holdout = REGISTRY.grain.among(snapshots[-2:-1])

    # The features have low cardinality, so train on their distinct combinations, weighted by count.
    train_df = samples.filter(~is_holdout & all_not_null("stopped"))
    label = col("stopped").cast("double").alias("label")
    train_df = materialize(
        train_df.groupBy(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, label).count()
    )
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    total = sum(label_counts.values())
    positives = label_counts.get(1.0, 0)
    if positives in (0, total):
        return samples.filter(is_holdout).select(
            "cnpj", lit((positives + 1) / (total + 2)).alias("risk"), "stopped"
        )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_WEIGHT / total,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(_assemble_features(train_df))
    predictions = model.transform(_assemble_features(samples.filter(is_holdout)))
    return predictions.select(
        "cnpj", vector_to_array("probability")[1].alias("risk"), "stopped"
    )


def _with_closure_label(
    establishments: DataFrame, snapshots: Sequence[str]
) -> DataFrame:
    """Return one row per active establishment and snapshot with its `stopped` label, excluding the latest snapshot."""
    is_active = is_active_establishment()
    opening_date = col("data_inicio_atividade")
    attributes = {
        "cnpj_basico": col("cnpj_basico"),
        "opening": when(
            (opening_date > UNKNOWN_OPENING_DATE) & (opening_date <= col("data")),
            opening_date,
        ),
        "role": col("identificador_matriz_filial"),
        "division": division("cnae_fiscal_principal"),
    }
    states = (
        establishments.filter(all_not_null("cnpj", "data"))
        .groupBy("cnpj", "data")
        .agg(
            (count_if(is_active) > 0).alias("active"),
            *(F.min(column).alias(name) for name, column in attributes.items())
        )
    )
    next_snapshot = create_map(
        *(
            lit(day).cast("date")
            for pair in itertools.pairwise(snapshots)
            for day in pair
        )
    )
    window = Window.partitionBy("cnpj").orderBy("data")
    is_listed_next = lead("data").over(window) == next_snapshot[col("data")]
    labelled = states.withColumn(
        "stopped", when(is_listed_next, ~lead("active").over(window))
    )
    return labelled.filter(col("active") & (col("data") < snapshots[-1]))


def _build_company_profiles(
    companies: DataFrame, snapshots: Sequence[str]
) -> DataFrame:
    return (
        companies.filter(REGISTRY.grain.among(snapshots))
        .groupBy(*COMPANY_KEY)
        .agg(
            F.max("porte").alias("porte"),
            F.max("natureza_juridica").alias("natureza_juridica"),
            F.max(positive_amount_or_null("capital_social")).alias("capital"),
        )
    )


def _with_derived_features(samples: DataFrame) -> DataFrame:
    log_age = bround(log1p(datediff("data", "opening") / DAYS_PER_YEAR) * 4) / 4
    log_capital = bround(log10("capital") * 2) / 2
    return (
        samples.withColumn("regime", regime_at_snapshot(col("data")))
        .withColumns({"log_age": log_age, "age_unknown": log_age.isNull()})
        .withColumns(
            {"log_capital": log_capital, "capital_unknown": log_capital.isNull()}
        )
        .fillna({"log_age": TYPICAL_LOG_AGE, "log_capital": TYPICAL_LOG_CAPITAL})
        .select("cnpj", "data", "stopped", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=CATEGORICAL_FEATURES,
        outputCol="categories",
    )
    return VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "categories"], outputCol="features"
    ).transform(hasher.transform(df))
