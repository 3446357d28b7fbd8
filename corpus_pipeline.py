"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``. Edge cases follow each stage's underlying operator, and all stages accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import byte_bpe
from ratewright.llm.chosen_path import JoinSettings, drop_near_duplicates
from ratewright.llm.corpus import text_digest, restore_columns, stash_columns
from ratewright.llm.language import fit_language_model, filter_by_language
from ratewright.llm.line_templates import TemplateSettings, drop_template_lines
from ratewright.llm.queries import (
    read_corpus,
    build_default_mix,
    load_default_vocabulary,
)
from ratewright.operators.frames import project
from ratewright.session import build_session, new_scratch_location, temporary_tables
from ratewright.sources.location import Location
from ratewright.sources.outputs import publish


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop any document it can't classify confidently.

    Null texts and texts with no letters are dropped. Unlabelled documents are classified like any other. If there are
    no labels to train on, every text that contains a letter is kept.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(r"text RLIKE r'\p{L}'")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, drop documents left blank as a result, and recompute ``n_chars``.

    Lines that recur only because a whole document was duplicated are kept, so the next stage can retain one intact
    copy. Null and empty texts pass through unchanged.
    """
    settings = TemplateSettings(copy_share=JoinSettings.threshold)
    cleaned_df = drop_template_lines(stash_columns(docs, "doc_id", "text"), settings)
    filtered_df = cleaned_df.filter(r"removed_lines = 0 OR text RLIKE r'\S'")
    return restore_columns(
        filtered_df, docs, text="text", n_chars="bigint(length(text))"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the earliest document in each group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero, one or two times according to the default mix. Blank texts are dropped."""
    return build_default_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``ids``, token count and lossless round-trip flag. A null text has no ids."""
    texts_df = project(
        docs, "doc_id", "lang", "source", "text", digest=text_digest("text")
    )
    encoded_df = byte_bpe.encode(texts_df, load_default_vocabulary(), round_trip=True)
    is_lossless = f"{text_digest('decoded')} = digest"
    return project(
        encoded_df,
        "doc_id",
        "lang",
        "source",
        "ids",
        n_tokens="bigint(size(ids))",
        is_lossless=is_lossless,
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing the output of each stage.

    Only the final result is retained. It is written to the new directory ``output_dir``, or by default to the session's
    shared scratch directory.
    """
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark, "corpus-stages") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        target = (
            Location(spark, output_dir)
            if output_dir
            else new_scratch_location(spark, "corpus")
        )
        return publish(final_stage(spark, docs, sf_dir), target)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder of documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
