"""Learning the upstream channel label from session traffic text.

Sessions whose last-click traffic carries an upstream channel label teach a
multinomial naive Bayes model which words of the source and medium go with
which label; the model then labels the sessions whose upstream label is
missing. Features are built with built-in column functions and hashed into a
fixed-width vector, so the model's size depends on the number of labels and
the hash width, never on the number of sessions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstvisit.spec import DEFAULT_SPEC, ReportSpec

HASH_WIDTH = 1 << 16
# Word pieces: runs of letters or digits in any script.
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def has_label(label: Column | str = "upstream_channel") -> Column:
    """True where the upstream label is set to something other than blanks."""
    label = F.col(label) if isinstance(label, str) else label
    return F.coalesce(F.length(F.trim(label)) > 0, F.lit(False))


def traffic_tokens(source: Column | str, medium: Column | str, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Tokens of a traffic pair: the whole cleaned values and their word pieces, tagged by field.

    Missing values take the report's placeholders, as the report treats them.
    Cleaning lowercases and trims, so 'Engine ' and 'engine' share tokens.
    """

    def field(value, default: str, tag: str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        clean = F.lower(F.trim(F.coalesce(value, F.lit(default))))
        pieces = F.filter(F.split(clean, WORD_SPLIT), lambda w: F.length(w) > 0)
        return F.concat(
            F.array(F.concat(F.lit(f"{tag}="), clean)),
            F.transform(pieces, lambda w: F.concat(F.lit(f"{tag}~"), w)),
        )

    return F.concat(field(source, spec.default_source, "s"), field(medium, spec.default_medium, "m"))


def with_tokens(sessions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    return sessions.withColumn("tokens", traffic_tokens("source", "medium", spec))


def label_pipeline(smoothing: float = 1.0) -> Pipeline:
    """Label indexing, hashed token counts and naive Bayes, as one fitted unit."""
    return Pipeline(stages=[
        StringIndexer(inputCol="upstream_channel", outputCol="label", stringOrderType="frequencyDesc"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_WIDTH),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def fit_labels(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fits the pipeline on sessions with tokens and a set upstream label."""
    return label_pipeline(smoothing).fit(labelled)


def predict_labels(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Adds ``predicted_channel`` and ``confidence`` (posterior of that label) to tokenized sessions."""
    indexer = model.stages[0]
    scored = model.transform(sessions.drop("label"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_channel", labels=indexer.labels)
    return (
        to_label.transform(scored)
        .withColumn("confidence", F.array_max(vector_to_array("probability")))
        .drop("features", "rawPrediction", "probability", "prediction", "label")
    )


def held_out_accuracy(labelled: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Accuracy on a random held-out share of labelled sessions, beside always guessing the commonest label.

    Columns: train_sessions, test_sessions, accuracy, majority_accuracy.
    """
    train, test = labelled.randomSplit([1 - test_share, test_share], seed)
    model = fit_labels(train)
    commonest = model.stages[0].labels[0]
    scored = predict_labels(model, test)
    return scored.agg(
        F.lit(train.count()).alias("train_sessions"),
        F.count(F.lit(1)).alias("test_sessions"),
        F.avg((F.col("predicted_channel") == F.col("upstream_channel")).cast("double")).alias("accuracy"),
        F.avg((F.col("upstream_channel") == F.lit(commonest)).cast("double")).alias("majority_accuracy"),
    )
