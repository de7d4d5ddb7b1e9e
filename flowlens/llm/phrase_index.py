"""Benchmark passages inside training documents, found through a positional inverted index.

The index stores a posting (term, document, position) for every document word that any test
passage uses. A passage is looked up from its rarest terms: their postings, shifted by the
term's offset in the passage, must agree on where the passage would begin. Only those
alignments are then compared word by word. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.columns import ascii_lower, document_key
from flowlens.llm.stored import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TEXT_END = ""


@dataclass(frozen=True)
class PhraseIndex:
    """The stored tables of an index.

    ``postings`` (document, term_id, pos) holds every occurrence of a passage term, and for
    each document the empty term at the position after its last word. ``passages`` (item,
    n, ipos, term_id) holds the passages word by word. ``document`` and ``item`` are structs
    of the id and a hash of the text, so that repeated and missing ids stay apart.
    """

    postings: DataFrame
    passages: DataFrame
    end_id: int


def _words(text: str) -> Column:
    """The runs of digits, ASCII letters and characters beyond ASCII in a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def build_phrase_index(documents: DataFrame, items: DataFrame) -> PhraseIndex:
    """Index ``documents`` (doc_id, text) for the words of ``items`` (item_id, text)."""
    own = items.select("item_id", _words("text").alias("words")).where("size(words) > 0")
    item = F.struct("item_id", F.xxhash64("words").alias("words_key")).alias("item")
    own = (own.select(item, F.size("words").alias("n"), F.posexplode("words").alias("ipos", "word"))
           .select("item", "n", "ipos", ascii_lower("word").alias("term")).distinct())
    ends = own.sparkSession.range(1).select(F.lit(TEXT_END).alias("term"))
    terms = stored(own.select("term").unionAll(ends).distinct().withColumn("term_id", F.monotonically_increasing_id()), "terms")

    words = F.concat(_words("text"), F.array(F.lit(TEXT_END)))
    postings = (documents.select(document_key(), F.posexplode(words).alias("pos", "word"))
                .select("document", "pos", ascii_lower("word").alias("term")).join(terms, "term")
                .select("document", "term_id", "pos"))
    end_id = terms.where(F.col("term") == TEXT_END).first()["term_id"]
    return PhraseIndex(stored(postings, "postings"), stored(own.join(terms, "term").drop("term"), "passages"), end_id)


def _rarest(index: PhraseIndex, window: int) -> DataFrame:
    """The places of the two rarest terms in every run of ``window`` passage words: item, n, ipos, term_id.

    A run with a term that no document has can't occur and gives nothing.
    """
    counts = index.postings.groupBy("term_id").agg(F.count("*").alias("df"))
    counted = index.passages.join(counts, "term_id", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    last_run = F.greatest(F.lit(0), F.col("n") - window)
    runs = counted.withColumn("run", F.explode(F.sequence(
        F.least(last_run, F.greatest(F.lit(0), F.col("ipos") - window + 1)), F.least(last_run, F.col("ipos")))))
    run = Window.partitionBy("item", "run")
    ranked = (runs.withColumn("least", F.min("df").over(run)).where("least > 0")
              .withColumn("rank", F.row_number().over(run.orderBy("df", "ipos"))))
    return ranked.where("rank <= 2").select("item", "n", "ipos", "term_id").distinct()


def phrase_matches(index: PhraseIndex, window: int = 10) -> DataFrame:
    """Document words inside an exact occurrence of ``window`` consecutive passage words.

    A passage with fewer words must occur whole. A document that opens inside a passage is
    aligned with a negative start. Gives ``document``, ``pos`` and ``item``; a word is listed
    once for each passage that covers it there.
    """
    places = _rarest(index, window)
    starts = (index.postings.join(places, "term_id")
              .groupBy("document", "item", "n", (F.col("pos") - F.col("ipos")).alias("start"))
              .agg(F.count_distinct("ipos").alias("agreeing")).where("agreeing >= least(n, 2)"))
    starts = stored(starts.select("document", "item", "start"), "alignments")
    expected = starts.join(index.passages, "item").withColumn("pos", F.col("start") + F.col("ipos"))
    around = index.postings.join(starts.select("document").distinct(), "document", "left_semi")
    matched = expected.join(around, ["document", "pos", "term_id"]).select("document", "item", "start", "n", "ipos", "pos").distinct()
    alignment = Window.partitionBy("document", "item", "start")
    islands = matched.withColumn("island", F.col("ipos") - F.row_number().over(alignment.orderBy("ipos")))
    unbroken = F.count("*").over(Window.partitionBy("document", "item", "start", "island"))
    return (islands.withColumn("unbroken", unbroken).where(F.col("unbroken") >= F.least("n", F.lit(window)))
            .select("document", "pos", "item").distinct())


def proximity_matches(index: PhraseIndex, span: int = 20, terms: int = 3) -> DataFrame:
    """Documents in which a passage's ``terms`` rarest words all stand within ``span`` words, in any order.

    Gives distinct ``document`` and ``item``. This finds passages that were reworded or
    reordered; passages with fewer different words than ``terms``, or with one of the rarest
    ones missing from all documents, match nothing.
    """
    counts = index.postings.groupBy("term_id").agg(F.count("*").alias("df"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("df", "term_id"))
    rare = (index.passages.select("item", "term_id").distinct().join(counts, "term_id", "left")
            .withColumn("df", F.coalesce("df", F.lit(0))).withColumn("rank", rank).where(F.col("rank") <= terms))
    nearby = Window.partitionBy("document", "item").orderBy("pos").rangeBetween(1 - span, 0)
    return (index.postings.join(rare.select("item", "term_id"), "term_id")
            .withColumn("met", F.size(F.collect_set("term_id").over(nearby)))
            .where(F.col("met") == terms).select("document", "item").distinct())


def benchmark_overlap(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document is benchmark text: one row per row of ``documents``.

    ``n_words``; ``n_hit``, the words inside any exact occurrence of ``window`` consecutive
    words of an item; ``items``, the sorted ids (as text) of the items that occur. Null and
    empty texts have no words. Items without words or without an id are never listed; the
    latter still count as hits.
    """
    index = build_phrase_index(documents, items)
    hits = phrase_matches(index, window)
    found = hits.groupBy("document").agg(F.count_distinct("pos").alias("n_hit"),
                                         F.sort_array(F.collect_set(F.col("item.item_id").cast("string"))).alias("items"))
    lengths = index.postings.where(F.col("term_id") == index.end_id).select("document", F.col("pos").alias("n_words"))
    return (lengths.join(found, "document", "left")
            .select("document", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
