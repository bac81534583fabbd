"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage consumes the output of the previous one. All but the last preserve the input columns, whatever their
names. Every stage processes full texts of any length and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, length, lit, sequence, sha2, size

from recorte.frames import unique_column_name
from recorte.llm import byte_bpe, mixing, recipe, secret_scan, simhash, toxicity
from recorte.llm.restart import run_restartable
from recorte.llm.token_rates import with_token_estimate
from recorte.sources.tables import Sources
from recorte.workspace import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in `sf_dir`.

    Only the text is scored, so duplicate rows are kept or dropped together. Null text is scored as an empty string.
    """
    return toxicity.drop_toxic(
        docs,
        recipe.train_toxicity_model(Sources(spark, sf_dir)),
        recipe.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance 3 or less).

    Null ids sort last, exact duplicate rows collapse to one, and null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars` if present. Keeps all rows; null text stays null."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the production data mixture. Documents from an upsampled source are repeated once per epoch.

    Weights are shares of the tokens that `encode` will produce, estimated from the measured token rate of each domain
    and language. Null and empty texts are never sampled, a null source or language forms its own group, and duplicate
    rows are counted separately.
    """
    domain_col = unique_column_name("domain", docs.columns)
    tokens_col = unique_column_name("tokens", docs.columns)
    with_domain = docs.withColumn(domain_col, recipe.source_domain(col("source")))
    with_tokens = with_token_estimate(
        with_domain, recipe.load_byte_vocabulary(), [domain_col, "lang"], tokens_col
    )
    mixed = mixing.sample_mixture(
        with_tokens, recipe.build_mixture(domain_col), col(tokens_col)
    )
    return mixed.drop(domain_col, tokens_col, "epoch").toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded ids, which equals that of the original text.

    Returns one row per input row. Duplicates are encoded once and numbered by a zero-based `epoch`. Null text has no
    token ids.
    """
    metadata_cols = ["doc_id", "lang", "source"]
    distinct = docs.groupBy(*metadata_cols, "text").agg(count("*").alias("reads"))
    encoded = byte_bpe.encode(
        distinct,
        recipe.load_byte_vocabulary(),
        [*metadata_cols, "reads"],
        ["ids", "decoded"],
    )
    derived_cols = {
        "n_tokens": size("ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    epoch = explode(sequence(lit(0), col("reads") - 1))
    return (
        encoded.withColumns(derived_cols)
        .withColumn("epoch", epoch)
        .drop("decoded", "reads")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def resume(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `work_folder` and resume after the last completed one.

    All stages rerun if the `documents` or `labels` files have changed. Recipe changes are not detected, so use a new
    folder after changing the recipe.
    """
    sources = Sources(spark, sf_dir)
    input_fingerprint = " ".join(map(sources.state, ["documents", "labels"]))
    stages = [
        (name, partial(stage_fn, spark, sf_dir=sf_dir)) for name, stage_fn in STAGES
    ]
    return run_restartable(
        sources.table("documents"), stages, work_folder, input_fingerprint
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to the shared folder as Parquet and read back."""
    docs = Sources(spark, sf_dir).table("documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
