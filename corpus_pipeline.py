"""Pipeline that turns raw documents into training sequences.

Each stage consumes the previous stage's output, and models are fitted on the stage's own input.
Filter stages return the retained rows unchanged, with all their columns, regardless of column
names. Texts are never truncated, and empty input produces empty output.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mixprep.llm.batches import filter_by_annotation
from mixprep.llm.language import fit_language_identifier, has_letter
from mixprep.llm.packing import split_into_pieces, pack_sequences
from mixprep.llm.quality import fit_quality_classifier
from mixprep.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, read_corpus
from mixprep.llm.simhash import drop_near_duplicates
from mixprep.session import new_work_folder


class NoLanguageLabelsWarning(UserWarning):
    """No text has a ``lang`` label to train on. A warnings filter can turn this into an error."""


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that the language identifier rejects.

    Null texts and texts without letters are always dropped. Duplicate rows and nulls in other
    columns, including ``lang``, are allowed. If no text has a ``lang`` label, no model can be
    trained, so the stage emits ``NoLanguageLabelsWarning`` and keeps every text with a letter.
    """
    identifier = fit_language_identifier(docs)
    if identifier.models:
        return filter_by_annotation(docs, identifier.identify, ~col("rejected"))
    unclassified_df = docs.filter(has_letter("text"))
    if not unclassified_df.isEmpty():
        warnings.warn(
            "No text has a lang, so no language is dropped", NoLanguageLabelsWarning, 2
        )
    return unclassified_df


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, including null and blank texts.

    Classification depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return filter_by_annotation(
        docs, fit_quality_classifier(docs).classify, col("kept")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each group (nulls last).

    Identical rows count as duplicates, as do all texts that are null or contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def make_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into sequences, each with its token ids and piece spans.

    A null or empty text yields only the end token. Duplicate rows and rows with null ids are packed
    normally, and pieces of equal length are ordered by document id. Other columns are ignored.
    """
    return pack_sequences(
        split_into_pieces(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("packing", make_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared work folder."""
    docs = read_corpus(spark, sf_dir)
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
