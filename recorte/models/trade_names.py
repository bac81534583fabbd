"""Predict an establishment's economic division from its trade name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    upper,
)

from recorte.frames import (
    filter_latest_period,
    create_empty_df,
    all_not_null,
    create_local_df,
)
from recorte.functions.codes import division
from recorte.functions.text import strip
from recorte.operators.skew import join_lookup
from recorte.workspace import broadcast_if_small, materialize

# Split on the last digit of the company key so that no company appears in both the training and holdout sets.
HOLDOUT_DIGITS = ("0", "5")
COMPANY_KEY_LENGTH = 8
# Smoothing pseudo-count per word, distributed according to the class priors, so rare words carry little weight.
WORD_PRIOR = 5.0


def predict_divisions_from_names(establishments: DataFrame) -> DataFrame:
    """Predict the division of establishments in the latest snapshot that have a trade name but no `declared` division.

    A fifth of the companies are held out of training and also scored, so accuracy can be measured.
    The model is naive Bayes over words, stored as a DataFrame so the vocabulary size is unbounded. Names are
    deduplicated for training and scoring, regardless of how many branches share them.
    """
    trade_name = col("nome_fantasia")
    casefolded_name = lower(upper(F.min(trade_name)))
    words = array_distinct(
        regexp_extract_all(casefolded_name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    tokenized_df = materialize(
        filter_latest_period(establishments, "data")
        .filter(all_not_null("cnpj") & (strip(trade_name) != ""))
        .groupBy("cnpj")
        .agg(
            sort_array(words).alias("words"),
            F.min(division("cnae_fiscal_principal")).alias("declared"),
        )
        .withColumn("name_key", unhex(sha2(array_join("words", " "), 256)))
    )
    is_training = all_not_null("declared") & ~substring(
        "cnpj", COMPANY_KEY_LENGTH, 1
    ).isin(*HOLDOUT_DIGITS)
    train_df = materialize(
        tokenized_df.filter(is_training)
        .select("words", col("declared").alias("division"))
        .distinct()
    )
    class_counts = dict(train_df.groupBy("division").count().collect())
    if not class_counts:
        return create_empty_df(
            establishments.sparkSession,
            "cnpj string, declared string, predicted string",
        )

    scoring_df = tokenized_df.filter(~is_training)
    majority_class = max(sorted(class_counts), key=class_counts.get)
    predictions = _predict_above_baseline(
        majority_class,
        scoring_df.select("name_key", "words").distinct(),
        train_df,
        class_counts,
    )
    return join_lookup(scoring_df, predictions, ["name_key"], "left").select(
        "cnpj", "declared", coalesce("division", lit(majority_class)).alias("predicted")
    )


def _predict_above_baseline(
    majority_class: str,
    names: DataFrame,
    train_df: DataFrame,
    class_counts: dict[str, int],
) -> DataFrame:
    """Return the most likely division for each name whose best score exceeds the majority class prior.

    A (word, division) pair absent from the training data scores 0, so only observed pairs need to be joined.
    """
    total = sum(class_counts.values())
    class_shares = [count / total for count in class_counts.values()]
    priors = create_local_df(
        names.sparkSession,
        "division string, prior double",
        division=list(class_counts),
        prior=class_shares,
    )
    # Cast to decimal so the sum is deterministic regardless of row order.
    word_score = log1p(col("count") / (WORD_PRIOR * col("prior"))).cast("decimal(12,6)")
    model = (
        train_df.select(explode("words").alias("word"), "division")
        .groupBy("word", "division")
        .count()
        .join(broadcast_if_small(priors, len(class_counts)), "division")
        .select("word", "division", "prior", word_score.alias("evidence"))
    )
    return (
        join_lookup(
            names.select("name_key", explode("words").alias("word")), model, ["word"]
        )
        .groupBy("name_key", "division")
        .agg(
            (
                log(F.max("prior") * total / class_counts[majority_class])
                + F.sum("evidence")
            ).alias("lead")
        )
        .filter(col("lead") > 0)
        .groupBy("name_key")
        .agg(max_by("division", struct("lead", "division")).alias("division"))
    )
