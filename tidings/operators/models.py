"""Headline text classifiers trained with Spark MLlib.

Both models share one feature pipeline (lower-cased word tokens, hashed
term frequencies, inverse document frequency) and a multinomial naive
Bayes classifier, which trains in a single distributed aggregation pass.
Rows are split into training and held-out sets by a hash of the article
link, so an article re-fetched in several runs never sits on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.session import cut_lineage

NUM_FEATURES = 1 << 16


def link_share(seed: int = 7) -> Column:
    """A number from 0 to 1 drawn for each ``url`` by a seeded hash."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("url")), F.lit(10_000)) / F.lit(10_000.0)


def split_by_link(df: DataFrame, held_out: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic train / held-out split by link."""
    return df.filter(link_share() >= held_out), df.filter(link_share() < held_out)


def text_classifier(label_col: str, stop_words: list[str] | None = None) -> Pipeline:
    """Tokenize titles, weight terms, and fit naive Bayes on ``label_col``."""
    stages = [
        StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern="[^\\p{L}\\p{N}_']+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words",
                         stopWords=stop_words if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ]
    return Pipeline(stages=stages)


def predict(model: PipelineModel, df: DataFrame, label_col: str) -> DataFrame:
    """Adds ``predicted_<label_col>`` as the original label text; rows need no label of their own."""
    labels = model.stages[0].labels
    out = PipelineModel(model.stages[1:]).transform(df)
    decode = IndexToString(inputCol="prediction", outputCol=f"predicted_{label_col}", labels=labels)
    return decode.transform(out)


def evaluate(predictions: DataFrame, label_col: str) -> DataFrame:
    """Per class: held-out rows, correct predictions, precision and recall."""
    pred = f"predicted_{label_col}"
    truth = predictions.groupBy(F.col(label_col).alias("class")).agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count_if(F.col(pred) == F.col(label_col)).alias("correct"),
    )
    guessed = predictions.groupBy(F.col(pred).alias("class")).agg(F.count(F.lit(1)).alias("predicted"))
    per = truth.join(guessed, "class", "full_outer").select(
        "class",
        F.coalesce("held_out", F.lit(0)).alias("held_out"),
        F.coalesce("correct", F.lit(0)).alias("correct"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    return per.select(
        "class", "held_out", "correct", "predicted",
        (F.col("correct") / F.nullif(F.col("predicted"), F.lit(0))).alias("precision"),
        (F.col("correct") / F.nullif(F.col("held_out"), F.lit(0))).alias("recall"),
    )


def train_and_label(learn_from: DataFrame, rows: DataFrame, label_col: str, target: str,
                    stop_words: list[str] | None = None, held_out: float = 0.2) -> DataFrame:
    """Train on labelled rows and label ``rows``, as ``predicted_<label_col>`` beside their columns.

    Both tables have url, title and the label column. Part of ``learn_from`` is held
    out; its metrics per class go to ``<target>/metrics``, the model to ``<target>/model``.
    """
    # Training makes several passes (indexing, document frequencies, class
    # sums); the input is materialised once in the shared folder instead of
    # being recomputed by each pass.
    learn_from = cut_lineage(learn_from)
    train, test = split_by_link(learn_from, held_out)
    model = text_classifier(label_col, stop_words).fit(train)
    model.write().overwrite().save(f"{target}/model")
    evaluate(predict(model, test, label_col), label_col).write.mode("overwrite").parquet(f"{target}/metrics")
    predicted = predict(model, rows, label_col).select(*rows.columns, f"predicted_{label_col}")
    return predicted.withColumn("held_out", link_share() < held_out)
