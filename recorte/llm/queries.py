"""Queries that run each corpus operator with its production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from recorte.llm import (
    byte_bpe,
    lexical_search,
    mixing,
    recipe,
    secret_scan,
    sharding,
    simhash,
    substrings,
    token_files,
    toxicity,
    vector_dedup,
    web_archives,
)
from recorte.llm.top_k import top_k
from recorte.llm.vectors import quantise
from recorte.sources.tables import Sources
from recorte.workspace import new_scratch_path, stage

QUERY_STRIDE = 50
NEIGHBOURS = 5
QUANTISATION_SCALE = 256
SHARDS, SEARCH_RESULTS = 16, 20


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and return its token count and digests of its ids and bytes."""
    docs = Sources(spark, folder).table("documents")
    return byte_bpe.encode(
        docs, recipe.load_byte_vocabulary(), outputs=["packed_ids", "decoded"]
    ).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the production mixture, returning one row per document and epoch with its leaf and token count."""
    docs = Sources(spark, folder).table("documents")
    token_count = mixing.word_count(col("text")).alias("n_tokens")
    doc_stats = docs.select(
        "doc_id",
        recipe.source_domain(col("source")).alias("domain"),
        "lang",
        "source",
        token_count,
    )
    return mixing.sample_mixture(doc_stats, recipe.build_mixture(), col("n_tokens"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each document through token files and return its stream offset, token count and token id checksum."""
    docs = Sources(spark, folder).table("documents")
    output_path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_path, recipe.load_word_encoder(spark), recipe.END_TOKEN_ID
    )
    tokenized_docs = token_files.read_token_files(spark, output_path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each page through packaged web archives and return its payload size, digest and original record."""
    output_path = new_scratch_path(spark, "archives")
    web_archives.write_packages(Sources(spark, folder).table("pages"), output_path)
    records = web_archives.read_packages(
        web_archives.list_written_packages(spark, output_path), payloads=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur in earlier documents and return word counts and a digest of each remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        Sources(spark, folder).table("documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours by quantised inner product for each embedding whose id is divisible by 50."""
    vector = quantise(col("embedding"), QUANTISATION_SCALE).alias("vector")
    embeddings = Sources(spark, folder).table("embeddings").select("vec_id", vector)
    return top_k(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), embeddings, NEIGHBOURS
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edges to near duplicates with the same label, its cluster, and whether it is kept."""
    return vector_dedup.near_duplicates(Sources(spark, folder).table("embeddings"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(Sources(spark, folder).table("documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all spans, including `random`."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return secret_scan.find_secrets(Sources(spark, folder).table("documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    sources = Sources(spark, folder)
    return toxicity.with_scores(
        sources.table("documents"), recipe.train_toxicity_model(sources)
    ).select(
        "doc_id",
        recipe.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip documents through 16 size-balanced shards and return each one's size, checksum, shard and position."""
    corpus = sharding.ShardedCorpus(spark, new_scratch_path(spark, "shards"))
    corpus.write(Sources(spark, folder).table("documents"), SHARDS)
    return corpus.read().select(
        "doc_id",
        sharding.record_size().alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 for each benchmark item, as candidates for benchmark contamination."""
    sources = Sources(spark, folder)
    index = stage(lexical_search.build_index(sources.table("documents")))
    return lexical_search.search(index, sources.table("benchmark"), SEARCH_RESULTS)
