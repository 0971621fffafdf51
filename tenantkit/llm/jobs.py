"""The corpus operators applied to a folder of tables.

Each function takes a SparkSession and the folder with the corpus tables
(``<root>/documents.parquet`` and so on) and returns a digest of the
operator's result, one row for each input row or piece of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantkit.llm import compression, contamination, language, language_model, mixing, packing, set_join, sharding, token_files, vectors, warc, whitening
from tenantkit.llm.staging import work_folder
from tenantkit.sources.tables import read_table


def _fold(parts: int) -> Column:
    """A stable number from 0 to ``parts`` - 1 for each document, by which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def rate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, repetition and the compression verdict of every document."""
    docs = read_table(spark, root, "documents")
    bands = compression.learn_bands(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", compression.text_quality(F.col("text"), bands).alias("found")).select("doc_id", "found.*")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among 64, with the size and checksum of its text as read back from that shard."""
    folder = work_folder(spark, "shards")
    placed = sharding.assign_shards(read_table(spark, root, "documents"), ["doc_id"], [f"shard-{k:02d}" for k in range(64)])
    sharding.write_shards(placed, folder)
    stored = spark.read.schema(placed.schema).parquet(folder)
    text = F.col("text").cast("binary")
    return stored.select("doc_id", "slot", "shard", F.octet_length(text).alias("text_bytes"), F.crc32(text).alias("text_crc32"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, by fixed weights."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_documents(docs, F.col("size"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", mixing.words_taken(F.col("parts")).alias("taken"))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in token files, read back from them."""
    folder = work_folder(spark, "tokens")
    files = token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_file(), folder)
    return token_files.read_token_files(files, folder)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 2048 tokens."""
    capacity = packing.Capacity()
    docs = read_table(spark, root, "documents")
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_file(), capacity.tokens), capacity)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record in web archives that store repeated payloads once."""
    folder = work_folder(spark, "archives")
    date = "2026-01-01T00:00:00Z"
    records = warc.archive_pages(read_table(spark, root, "pages"), f"{folder}/captured", date)
    resolved = warc.resolve_revisits(records)
    return warc.read_archives(warc.rewrite_archives(resolved, f"{folder}/captured", f"{folder}/stored"), f"{folder}/stored")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The size of every document's set of five-word runs, and the group of near copies it is in."""
    return set_join.near_duplicate_groups(read_table(spark, root, "documents"))


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near copies, and the smallest vector of its group."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the documents is held out from training."""
    docs = read_table(spark, root, "documents")
    corpus = language_model.read_corpus(docs, F.coalesce(_fold(7) == 2, F.lit(False)))
    return language_model.score_documents(corpus, language_model.train(corpus))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and in how many of its items."""
    found = contamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every vector, whose entries are counted in steps of 1/64."""
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = read_table(spark, root, "embeddings").select("vec_id", F.when(finite, steps).alias("x"))
    found = whitening.whiten(rows, whitening.fit_whitening(rows.where("x is not null"), 16))
    return found.select("vec_id", "n", "deviation", F.inline("components")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )
