"""From a raw document table to training tokens.

Each stage takes (spark, documents, data_dir) and returns the documents it keeps, with the
same columns; the last one returns their tokens. ``run`` applies the stages in order and
stores what each one keeps, so a failed run can be followed stage by stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.byte_pairs import encode_texts, load_byte_pairs
from flowlens.llm.columns import document_key
from flowlens.llm.language import UNDETERMINED, identify_language, train_language_model
from flowlens.llm.line_runs import drop_repeated_lines
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.phrase_index import benchmark_overlap
from flowlens.llm.stored import stored
from flowlens.sources.tables import read_table


def _new_column(documents: DataFrame, name: str) -> str:
    """``name``, with underscores added while the table already has such a column."""
    while name in documents.columns:
        name += "_"
    return name


def known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which one language is more likely than all others together; texts without letters go.

    The languages are learnt from the documents that have a label. A table without any keeps all of its documents.
    """
    column = _new_column(documents, "language")
    model = train_language_model(documents)
    if not model.languages:
        return documents
    judged = identify_language(documents, model, column)
    return judged.where((F.col(column).lang != UNDETERMINED) & (F.col(column).score > 0.5)).drop(column)


def unrepeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove runs of lines that an earlier document has; documents with nothing else go."""
    column = _new_column(documents, "removed")
    cleaned = drop_repeated_lines(documents, column=column)
    kept = cleaned.where((F.col(column) == 0) | F.col("text").rlike(r"\S")).drop(column)
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return kept.select(documents.columns)


def one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if it is loaded repeatedly.

    A document is its id and its text: if another text has the same id, each is judged by
    itself. Documents without an id go if a near copy has one, and else stay.
    """
    judged = stored(near_duplicates(documents).groupBy(F.struct("doc_id", "text_key").alias("judged"))
                    .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows")), "corpus_groups")
    same = document_key() == F.col("judged")
    once = documents.join(judged.where("not kept or rows > 1").select("judged"), same, "left_anti")
    repeated = documents.join(judged.where("kept and rows > 1").select("judged"), same, "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    overlap = benchmark_overlap(documents, read_table(spark, data_dir, "benchmark"))
    leaks = overlap.where("n_hit > 0").select(F.col("document").alias("leak")).distinct()
    return documents.join(leaks, document_key() == F.col("leak"), "left_anti")


def tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, their number, and whether they decode to exactly its text."""
    vocabulary = load_byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_texts(documents.select("doc_id", "text"), vocabulary, decoded="decoded")
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


STAGES = [
    ("language", known_languages),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), f"corpus_{name}")
    return documents
