"""A text classifier for negative posts, trained and applied with Spark ML.

Texts are split into lower-cased Unicode word tokens plus word pairs and
hashed into a sparse binary term vector for a multinomial naive Bayes model.
Fitting is one distributed aggregation of term counts per class, so training
cost is a single pass over the labels; scoring is a map-only transform. The
model is small (one weight per hashed term and class) and is saved to the
shared work folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.operators.common import decoded_rows, once_per_position
from postwire.schema import POSITION

FOLDS = 5
FEATURES = 1 << 18


def negativity_pipeline() -> Pipeline:
    """Tokens and word pairs -> hashed binary terms -> multinomial naive Bayes on ``label``."""
    tokens = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[^\p{L}\p{N}@#']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    joined = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="features", numFeatures=FEATURES, binary=True)
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.3,
                       probabilityCol="_prob")
    return Pipeline(stages=[tokens, pairs, joined, tf, model])


def labelled(text_labels: DataFrame) -> DataFrame:
    """Rows with a label, as ``label_id, text, negative, label``."""
    return text_labels.where(F.col("negative").isNotNull() & F.col("text").isNotNull()).select(
        "label_id", "text", F.col("negative").cast("int").alias("negative"),
        F.col("negative").cast("double").alias("label"),
    )


def negative_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("_prob"))[1]


def _require_labels(rows: DataFrame) -> DataFrame:
    if rows.isEmpty():
        raise ValueError("no labelled texts to train the negativity classifier on")
    return rows


def train(text_labels: DataFrame) -> PipelineModel:
    """Fit the classifier on every labelled row."""
    return negativity_pipeline().fit(_require_labels(labelled(text_labels)))


def cross_validated_scores(text_labels: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Per labelled row: ``fold = label_id mod folds`` and the score of a model trained on the other folds."""
    rows = _require_labels(labelled(text_labels)).withColumn(
        "fold", F.pmod(F.col("label_id"), F.lit(folds)).cast("int")).cache()
    parts = []
    for fold in range(folds):
        model = negativity_pipeline().fit(rows.where(F.col("fold") != fold))
        held_out = model.transform(rows.where(F.col("fold") == fold))
        parts.append(held_out.select("label_id", "fold", "negative", negative_probability(held_out).alias("score")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def score_messages(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Negativity score of every distinct decoded message with text."""
    posts = decoded_rows(raw, ("text", "author_id")).where(F.col("text").isNotNull())
    scored = model.transform(posts)
    score = negative_probability(scored)
    # Copies score alike, so only their scores cross the de-duplication shuffle.
    return once_per_position(scored.select(*POSITION, "author_id", score.alias("score"))).withColumn(
        "negative", F.col("score") >= 0.5)


def negativity_share_by_author(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Per author: scored messages, how many the model judges negative, and their share."""
    scored = score_messages(model, raw).where(F.col("author_id").isNotNull())
    return scored.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("negative"), 1)).alias("negative_messages"),
        F.avg(F.col("negative").cast("double")).alias("negative_share"),
        F.avg("score").alias("mean_score"),
    )
