"""Turn a documents table into encoded training data, one stage after another.

Toxic documents go, one document of each group of near duplicates stays, secrets
are replaced, sources are mixed to their weights, and texts become piece ids.
Every stage takes (session, documents, folder of tables) and returns a DataFrame;
all but the last return the columns of the documents they got. A stage's result
is written as Parquet and read again as the next one's input, so a lost executor
costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import stored
from tidings.llm.mixing import mix
from tidings.llm.ngram_join import one_of_each_group
from tidings.llm.pieces import default_model, encode, load_vocabulary
from tidings.llm.queries import held_out
from tidings.llm.secrets import find_secrets, fit_random_strings, redact_secrets
from tidings.llm.toxicity import fit_toxicity, score_toxicity
from tidings.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the folder's labels."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_toxicity(docs, model, score="__toxicity").filter("__toxicity < 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates, once; rows without id all stay."""
    return one_of_each_group(docs, words=5, percent=80)


def replace_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in the place of every secret; ``n_chars`` follows the new text."""
    clean = redact_secrets(find_secrets(docs, fit_random_strings(docs)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast("long"))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix sources to their weights; documents of scarce sources come twice."""
    return mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; returns doc_id, source and the piece ids."""
    return encode(docs, load_vocabulary(default_model())).select("doc_id", "source", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", replace_secrets),
    ("source mixture", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
