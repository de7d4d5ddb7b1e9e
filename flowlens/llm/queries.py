"""The training-data jobs over whole tables: each takes (spark, data_dir) and returns one row per item judged."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.byte_pairs import encode_texts, load_byte_pairs
from flowlens.llm.dataset_manifest import folded_root, row_digest, row_proofs
from flowlens.llm.language import identify_language, train_language_model
from flowlens.llm.line_runs import drop_repeated_lines
from flowlens.llm.near_duplicates import near_duplicates
from flowlens.llm.nearest_vectors import nearest_vectors
from flowlens.llm.periodic_runs import periodic_runs, strongest_run
from flowlens.llm.phrase_index import benchmark_overlap
from flowlens.llm.piece_counts import count_pieces, load_pieces
from flowlens.llm.seating_model import fit_seating_model, score_texts
from flowlens.llm.tree_search import largest_products
from flowlens.llm.url_rules import judge_addresses
from flowlens.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A stable fold number of each document, from the CRC-32 of its id's text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw every fourth one.

    Documents whose id falls into the held-out fold (``held_out``) measure its accuracy.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(documents.where(_fold(4) != 2))
    judged = identify_language(documents.select("doc_id", "text"), model)
    return judged.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
                         F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without runs of lines (50 words or more) that an earlier document already has."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents (similarity 0.75 over five-word shingles) and the one to keep of each."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to benchmark passages, and to which."""
    overlap = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return overlap.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair tokens and of the text they decode to.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = load_byte_pairs(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary, decoded="decoded")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding, among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)


def strongest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 20 largest inner products of every 20th embedding with all others, in steps of 1/64 for each component.

    Embeddings that are null or hold null or non-finite components take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", steps.alias("vector"))
    return largest_products(vectors.where("vec_id % 20 = 0"), vectors)


#: Hosts and path starts to allow or block.
ADDRESS_RULES = """
    select * from values
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    as rules (host, path, verdict)
"""


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_addresses(pages, spark.sql(ADDRESS_RULES)).drop("url")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model that never saw every seventh one."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_seating_model(documents.where(_fold(7) != 2))
    scored = score_texts(documents.withColumn("held_out", F.coalesce(_fold(7) == 2, F.lit(False))), model)
    return scored.select("doc_id", "held_out", "likelihood.n_tokens", "likelihood.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "likelihood.base_score", "likelihood.score")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The length of every document in word pieces, by greedy longest match over a tokenizer's vocabulary.

    ``tokenizer`` is a path as for ``tokenized_documents``.
    """
    pieces = load_pieces(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), pieces).drop("text")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of 24 words or more that say the same at least three times in a row, for each of ``documents``.

    Gives their number, the one repeated most often (exponent: length over period), and digests
    of all of them and of the text in which each is cut to its first period.
    """
    found = documents.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found", strongest_run(F.col("found.runs")).alias("best"))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))


def audited_documents(documents: DataFrame) -> DataFrame:
    """Check a copy of every document's text (column ``copy``) against a manifest of the documents themselves.

    Gives the document's digest, the roots of its source and of the whole table, a digest of
    its proof, the root that the copy leads to, and whether that is the true one.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    held = F.struct("doc_id", row_digest(*fields, "copy").alias("held"))
    proofs = row_proofs(documents, "source", "doc_id", row_digest(*fields, "text"), held).withColumn("folded_root", folded_root("row.held", "proof"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
