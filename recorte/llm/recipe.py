"""Production settings shared by the queries and the corpus pipeline."""

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from recorte.errors import SettingsError
from recorte.llm import toxicity
from recorte.llm.mixing import MixtureLevel, Mixture
from recorte.llm.subwords import SubwordModel
from recorte.llm.token_files import HuggingFaceEncoder
from recorte.llm.vocabulary import Vocabulary
from recorte.sources.tables import Sources

END_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.7

# Sources for each curated domain. All other sources belong to the "web" domain.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
    "encyclopedia": ["src10", "src11"],
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.2, "books": 0.15, "encyclopedia": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(
            "Set TOKENIZER_DIR to the folder with the tokenizers' files."
        )
    return os.path.join(tokenizer_dir, filename)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary of 50,256 tokens."""
    return Vocabulary.load(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))


def load_word_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> HuggingFaceEncoder:
    """Load the lowercase tokenizer of 49,408 tokens with end-of-word markers. It does not preserve whitespace."""
    return HuggingFaceEncoder(
        spark, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )


def source_domain(source: Column) -> Column:
    """Map a source to its domain."""
    curated_cases = [
        when(source.isin(sources), domain) for domain, sources in DOMAIN_SOURCES.items()
    ]
    return coalesce(*curated_cases, lit("web"))


def build_mixture(domain_col: str = "domain") -> Mixture:
    """Build a mixture of 80% of the corpus by `domain_col`, language and equal-weight source, for at most 2 epochs."""
    levels = [
        MixtureLevel(domain_col, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(levels, share=0.8, max_epochs=2)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout split excluded from training. False for a null id."""
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(sources: Sources) -> SubwordModel:
    """Train a toxicity classifier on the `documents` whose `labels` are not held out."""
    return toxicity.train(
        sources.table("documents"),
        sources.table("labels").filter(~is_held_out(col("doc_id"))),
    )
