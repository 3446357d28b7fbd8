"""Predefined jobs over a directory containing the ``documents``, ``pages`` and ``embeddings`` tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Vocabularies are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import byte_bpe
from ratewright.llm.chosen_path import jaccard_join
from ratewright.llm.chunks import get_tokenizer_path
from ratewright.llm.language import fit_language_model, identify_languages
from ratewright.llm.line_templates import drop_template_lines
from ratewright.llm.mixing import Mix, MixSettings, mix_sources
from ratewright.llm.spot_signatures import cluster_by_signatures
from ratewright.llm.substring_dedup import remove_duplicate_passages
from ratewright.llm.token_files import TokenStore
from ratewright.llm.url_filter import RULE_SCHEMA, classify_urls
from ratewright.llm.voronoi_search import quantize, top_inner_products
from ratewright.operators.frames import project
from ratewright.session import new_scratch_location
from ratewright.sources.tables import create_small_dataframe, table_location

URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)
_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, FALSE)"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``. Single-file tables are repartitioned to use all cores."""
    location = table_location(spark, data_dir, table_name)
    df = spark.read.parquet(location.path)
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if location.is_file()
        else df
    )


def load_default_vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def build_default_mix(documents: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus in at most two epochs, weighting sources 5, 2, 1, 5, ... in name order."""

    def assign_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
        return dict(zip(sources, cycle((5, 2, 1))))

    return mix_sources(documents, assign_weights, MixSettings(budget=1.5, max_epochs=2))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of 50 or more words that already appear in an earlier document."""
    return remove_duplicate_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments under the default mix."""
    plan = build_default_mix(read_corpus(spark, data_dir)).documents
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read back each one's offset, token count and checksum."""
    store = TokenStore(new_scratch_location(spark, "tokens"))
    store.write(
        read_corpus(spark, data_dir), get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return project(
        store.documents(), "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)"
    )


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more distinct texts."""
    return drop_template_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and their decoded bytes."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    return project(
        byte_bpe.encode(documents, load_default_vocabulary(), round_trip=True),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus. The rest is flagged ``held_out``."""
    documents = project(
        read_corpus(spark, data_dir), "doc_id", "text", "lang", held_out=_IS_HELD_OUT
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents.drop("lang"), model).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir))


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by fingerprint, grouping texts with the same prose regardless of surrounding boilerplate."""
    return cluster_by_signatures(read_corpus(spark, data_dir))


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``, propagating blocks to its aliases."""
    classified = classify_urls(
        read_corpus(spark, data_dir, "pages"),
        create_small_dataframe(spark, URL_RULES, RULE_SCHEMA),
        redirects,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantized to steps of 1/64."""
    vectors = project(
        read_corpus(spark, data_dir, "embeddings"),
        "vec_id",
        vector=quantize("embedding", 64),
    )
    return top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, exclude_own=True
    )
