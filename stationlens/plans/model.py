"""Training and evaluating the above-median ridership classifier.

The classifier is a multilayer perceptron with hidden layers of 32 and 16 units over
the 25 features. It is trained in rounds (``operators.network``); the weights of the
first round reaching the lowest validation loss are kept, and training stops 20
rounds after the last strict improvement (or at the round cap). The result is a
Spark ML model, which scores rows without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import (MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.operators.metrics import binary_metrics, logit_to_class, sigmoid
from stationlens.operators.network import training_rounds
from stationlens.operators.aggregates import distinct_values
from stationlens.operators.splitting import VALIDATION_SHARE, stratified_split
from stationlens.plans.features import FEATURES, FRACTIONS, RANKED

HIDDEN_LAYERS = [32, 16]
PATIENCE = 20
MAX_ROUNDS = 29_999
PASSES_PER_ROUND = 1
# A pass over this many rows takes about as long as starting a task.
ROWS_PER_TASK = 20_000
DEFAULT_SEED = 7
SPLITS = ["train", "validation", "test"]


@dataclass
class TrainingResult:
    model: MultilayerPerceptronClassificationModel
    history: DataFrame
    best_round: int


def split_features(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Feature rows with an exact per-agency train/validation/test split."""
    return stratified_split(features, "agency", seed)


def assemble(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Add the ``features`` vector and a double ``label`` (above_median).

    A feature without any value has no median to fill its gaps; it enters as a
    constant 0, which the model cannot learn from.
    """
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}")
                              for c in features])
    out = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="features",
                          handleInvalid="keep").transform(filled).drop(*[f"_f_{c}" for c in features])
    return out.withColumn("label", F.col("above_median").cast("double"))


def with_logits(model: MultilayerPerceptronClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``logit`` = raw score of class 1 minus raw score of class 0."""
    raw = vector_to_array(F.col("rawPrediction"))
    scored = model.transform(df)
    return scored.withColumn("logit", raw[1] - raw[0]).drop(
        "rawPrediction", "probability", "prediction")


def _as_spark_model(sample: DataFrame, layers: list[int], weights) -> MultilayerPerceptronClassificationModel:
    """A Spark ML model with the given weights; fitting stops before the first step."""
    return MultilayerPerceptronClassifier(layers=layers, maxIter=0, solver="l-bfgs").setInitialWeights(
        Vectors.dense(weights)).fit(sample)


def train_with_early_stopping(train: DataFrame, validation: DataFrame, seed: int = DEFAULT_SEED,
                              patience: int = PATIENCE, max_rounds: int = MAX_ROUNDS,
                              iterations: int = PASSES_PER_ROUND) -> TrainingResult:
    """Fit in rounds of ``iterations`` passes; keep the model with the lowest validation loss.

    ``train`` and ``validation`` are assembled frames; they are persisted once
    here and reused by every round.
    """
    spark = train.sparkSession
    if validation.isEmpty():
        raise ValueError("validation split is empty: every agency has fewer than 8 rows")
    n_train = train.count()
    if n_train == 0:
        raise ValueError("training split is empty")
    n_features = len(train.select("features").first()[0])
    both = (train.withColumn("validates", F.lit(False)).unionByName(validation.withColumn("validates", F.lit(True)))
            .select(vector_to_array("features").alias("x"), F.col("label").cast("int").alias("y"), "validates")
            .repartition(1 + n_train // ROWS_PER_TASK).persist(StorageLevel.MEMORY_AND_DISK))
    layers = [n_features, *HIDDEN_LAYERS, 2]
    best = (float("inf"), 0, None)
    history: list[tuple[int, float, float]] = []
    for round_no, (weights, train_loss, val_loss) in enumerate(training_rounds(both, layers, seed, iterations), 1):
        history.append((round_no, train_loss, val_loss))
        if val_loss < best[0]:
            best = (val_loss, round_no, weights)
        if round_no - best[1] >= patience or round_no >= max_rounds:
            break
    both.unpersist()
    rows = [(r, t, v, r == best[1]) for r, t, v in history]
    hist = spark.createDataFrame(
        rows, "round bigint, train_loss double, validation_loss double, is_best boolean")
    return TrainingResult(model=_as_spark_model(train.limit(1), layers, best[2]), history=hist, best_round=best[1])


def score(model: MultilayerPerceptronClassificationModel, df: DataFrame) -> DataFrame:
    """Probability of class 1 and the predicted class for every row."""
    scored = with_logits(model, df)
    return (scored.withColumn("probability", sigmoid(F.col("logit")))
            .withColumn("prediction", logit_to_class(F.col("logit"))))


@dataclass
class Evaluation:
    split_table: DataFrame
    training: TrainingResult
    scored: DataFrame
    split_metrics: DataFrame
    test_accuracy: DataFrame


def train_and_evaluate(features: DataFrame, seed: int = DEFAULT_SEED,
                       iterations: int = PASSES_PER_ROUND) -> Evaluation:
    """Split, fit with early stopping, score every row, report per split and agency."""
    split = assemble(split_features(features, seed)).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    validation = split.where(F.col("split") == "validation")
    result = train_with_early_stopping(train, validation, seed=seed, iterations=iterations)
    scored = score(result.model, split)
    metrics = binary_metrics(scored, ["split"])
    split_metrics = metrics.select("split", "rows", "accuracy", "f1", "auc", "log_loss")
    test = scored.where(F.col("split") == "test")
    test_accuracy = test.groupBy("agency").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return Evaluation(split_table=split, training=result, scored=scored,
                      split_metrics=split_metrics, test_accuracy=test_accuracy)


def leave_one_agency_out(features: DataFrame, seed: int = DEFAULT_SEED, iterations: int = PASSES_PER_ROUND
                         ) -> DataFrame:
    """How well a model trained on all other agencies predicts each agency's busy stations.

    Of every other agency's rows an eighth validates. The held-out agency has no part in
    training or stopping, and agencies are no features. Without validation rows, or
    with one label to learn, the metrics are null.
    """
    spark = features.sparkSession
    columns = RANKED + FRACTIONS
    drawn = stratified_split(features.select("station", "agency", "above_median", *columns), "agency", seed, train=0.0,
                             validation=VALIDATION_SHARE)
    rows = assemble(drawn, columns).select("agency", "features", "label", (F.col("split") == "validation").alias("validates")
                                           ).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per agency and role: no more than there are models to train.
    sizes = rows.groupBy("agency", "validates").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("busy")).collect()
    agencies = [r[0] for r in distinct_values(rows, "agency").collect()]
    counts, scored = [], None
    for held in agencies:
        others = [r for r in sizes if r["agency"] != held]
        own = [r for r in sizes if r["agency"] == held]
        n_train = sum(r["n"] for r in others if not r["validates"])
        n_validation = sum(r["n"] for r in others if r["validates"])
        n_test, busy = sum(r["n"] for r in own), sum(r["busy"] for r in own)
        counts.append((held, n_train, n_validation, n_test, max(busy, n_test - busy) / n_test))
        if n_validation and 0 < sum(r["busy"] for r in others if not r["validates"]) < n_train:
            known = rows.where(~F.col("agency").eqNullSafe(held))
            fitted = train_with_early_stopping(known.where("not validates"), known.where("validates"), seed, iterations=iterations)
            tested = with_logits(fitted.model, rows.where(F.col("agency") == held)).select("agency", "label", "logit")
            scored = tested if scored is None else scored.unionAll(tested)
    table = spark.createDataFrame(
        counts, "agency string, train_rows bigint, validation_rows bigint, test_rows bigint, baseline double")
    metrics = (spark.createDataFrame([], "agency string, accuracy double, f1 double, auc double") if scored is None
               else binary_metrics(scored, ["agency"]).select("agency", "accuracy", "f1", "auc"))
    return table.join(metrics, "agency", "left")


def fixed_score_metrics(features: DataFrame) -> DataFrame:
    """Per-agency metrics of the stand-in score z = 4*transit + 2*population - 3."""
    z = 4 * F.col("pct_commute_by_transit") + 2 * F.col("population") - 3
    scored = (features.select("agency", z.alias("logit"),
                              F.col("above_median").cast("double").alias("label"))
              .where(F.col("logit").isNotNull()))
    return binary_metrics(scored, ["agency"]).select(
        "agency", "rows", "log_loss", "accuracy", "f1", "auc")


# ------------------------------------------------------------ reference SQL
# DuckDB statement for the stand-in score metrics, over the feature table.

def _fixed_score_sql() -> str:
    from stationlens.plans.features import STATION_FEATURE_TABLE_SQL
    return f"""
WITH f AS ({STATION_FEATURE_TABLE_SQL}),
s AS (SELECT agency, 4 * pct_commute_by_transit + 2 * population - 3 AS z,
             CASE WHEN above_median THEN 1.0 ELSE 0.0 END AS y FROM f),
s2 AS (SELECT *, CASE WHEN 1 / (1 + exp(-z)) > 0.5 THEN 1.0 ELSE 0.0 END AS p FROM s
       WHERE z IS NOT NULL),
a AS (SELECT agency,
        sum(CASE WHEN pz.z > nz.z THEN 1.0 WHEN pz.z = nz.z THEN 0.5 ELSE 0.0 END) AS won,
        count(*) AS pairs
      FROM s2 pz JOIN s2 nz USING (agency) WHERE pz.y = 1 AND nz.y = 0 GROUP BY agency)
SELECT s2.agency, count(*) AS rows,
  avg(greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS log_loss,
  avg(CASE WHEN p = y THEN 1.0 ELSE 0.0 END) AS accuracy,
  coalesce(2.0 * count(*) FILTER (WHERE p = 1 AND y = 1) /
    nullif(2 * count(*) FILTER (WHERE p = 1 AND y = 1) + count(*) FILTER (WHERE p = 1 AND y = 0)
           + count(*) FILTER (WHERE p = 0 AND y = 1), 0), 0.0) AS f1,
  any_value(a.won / a.pairs) AS auc
FROM s2 LEFT JOIN a ON s2.agency = a.agency GROUP BY s2.agency
"""


FIXED_SCORE_METRICS_SQL = _fixed_score_sql()
