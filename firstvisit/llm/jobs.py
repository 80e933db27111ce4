"""Jobs over a folder of corpus tables: one function of (spark, data folder) for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.llm.decontamination import benchmark_overlaps
from firstvisit.llm.exact_copies import exact_copies
from firstvisit.llm.importance import MAX_TARGET, resample
from firstvisit.llm.licenses import license_statements
from firstvisit.llm.line_dedup import drop_repeated_lines
from firstvisit.llm.middle import fill_in_middle, restored
from firstvisit.llm.neighbours import nearest_neighbours
from firstvisit.llm.ngram_join import SimilarityRule, similar_documents
from firstvisit.llm.packing import pack_documents
from firstvisit.llm.repeats import remove_repeats
from firstvisit.llm.token_store import read_tokens, write_tokens
from firstvisit.llm.toxicity import fit_toxicity, score_toxicity
from firstvisit.sources.storage import fresh_folder

TOXIC_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies when all documents are packed into sequences of 1024 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"), with_ids=False).drop("ids")


def stored_token_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents' token ids to a new store and reports each document as read back from it."""
    path = fresh_folder(spark, "tokens")
    write_tokens(_table(spark, sf_dir, "documents"), path)
    return read_tokens(spark, path).drop("ids")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a third of all ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with a model learned from the labelled ones that are not held out."""
    docs = _table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, _table(spark, sf_dir, "labels").where(~held_out()))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "n_words", "passages")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of a benchmark item found in a document."""
    return benchmark_overlaps(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def line_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without lines that nearly repeat an earlier line."""
    return drop_repeated_lines(_table(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word n-grams are at least 90 percent equal."""
    return similar_documents(_table(spark, sf_dir, "documents"), SimilarityRule(words=3, percent=90))


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sample of the documents that read like those labelled as good, as large a share as is good among the labelled ones.

    Without labels the sample is empty.
    """
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    share = labels.where("quality in (0, 1)").agg(F.avg("quality")).first()[0] or 0.0
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(
        F.xxhash64("doc_id")).limit(MAX_TARGET)
    return resample(docs, docs.join(F.broadcast(good), "doc_id"), share)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once.

    ``text`` is the remaining text; a character of which only some bytes were removed is replaced by U+FFFD.
    """
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    return remove_repeats(_table(spark, sf_dir, "documents")).withColumn("text", left).drop("kept")


def stated_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of a document that states a known license."""
    return license_statements(_table(spark, sf_dir, "documents"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth vector."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def copies_to_keep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of all documents with the same text but for white space stays."""
    return exact_copies(_table(spark, sf_dir, "documents"))


def middle_filling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hashes of every document rewritten for fill-in-the-middle training, and of the text restored from it."""
    return fill_in_middle(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))
