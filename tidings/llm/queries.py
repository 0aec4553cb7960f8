"""The operators of this package applied to the tables of a folder.

Each function takes a session and a folder of ``<table>.parquet`` tables, works
on whole tables and whole texts, and returns one row per document, page or hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.collocations import find_collocations
from tidings.llm.fill_in_middle import fill_in_middle, restore
from tidings.llm.html_text import extract_main_text
from tidings.llm.mixing import allocate
from tidings.llm.ngram_join import near_duplicates
from tidings.llm.pieces import decode, default_model, encode, load_vocabulary
from tidings.llm.quality import fit_quality, score_quality
from tidings.llm.secrets import find_secrets, fit_random_strings, written
from tidings.llm.syncmers import compare_with_edits
from tidings.llm.token_files import default_tokenizer, read_tokens, write_tokens
from tidings.llm.topk import top_k, whole_numbers
from tidings.llm.toxicity import fit_toxicity, score_toxicity
from tidings.llm.warc import read_archives, write_archives
from tidings.session import new_work_dir
from tidings.sources.tables import read_table


def held_out() -> Column:
    """A fixed fifth of all documents, never used to fit a model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, judged by labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_toxicity(docs, model, score="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, judged by labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_quality(docs, model, score="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how near it is to an edited copy and to the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mixture of all sources takes from each document."""
    mixed = allocate(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    taken = F.col("size") * F.size("mix_shards")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "mix_shards")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys, long hexadecimal numbers or random strings."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_random_strings(docs)).select("doc_id", "secret_spans")
    count = lambda kind: F.size(F.filter("secret_spans", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("secret_spans", lambda x: x["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secret_spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts, notices and comments."""
    texts = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files under the shared folder; returns what the archives hold."""
    target = new_work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(spark, target, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by inner product of every hundredth vector among all others."""
    vectors = whole_numbers(read_table(spark, folder, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=90)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as SentencePiece ids, and the text that they decode to."""
    vocabulary = load_vocabulary(default_model())
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    found = encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids")
    return decode(found, vocabulary)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest set phrases of each language, of two or three words."""
    return find_collocations(read_table(spark, folder, "documents").select("lang", "text"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged to fill in its middle, and what the rearranged text restores to."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("made.units").alias("n"), "made.form", "made.prefix_chars", "made.middle_chars",
        F.sha2(F.col("made.text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("made.text"), F.col("made.form")).cast("binary"), 256).alias("restored_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as flat token files under the shared folder; returns what the files hold."""
    target = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), target, default_tokenizer())
    return read_tokens(spark, target, ids=False).drop("token_ids")
