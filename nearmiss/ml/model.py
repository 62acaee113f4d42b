"""The trip-duration model: feature assembly, category detection, boosted trees.

The pipeline is ``VectorAssembler -> VectorIndexer -> GBTRegressor``, fitted
as one :class:`~pyspark.ml.Pipeline` on the training rows only, so category
detection never sees the test rows.  Spark ML aggregates split statistics on
the executors; the driver only grows the (small) trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns that are never model inputs: the label, raw timestamps and ids.
EXCLUDED = ("label", "pickup_datetime", "dropoff_datetime", "trip_id", "accident_id")

# Boosting settings: 10 rounds of depth-5 trees, 32 bins, step 0.1, squared loss.
GBT_PARAMS = dict(maxIter=10, maxDepth=5, maxBins=32, stepSize=0.1, lossType="squared")

# A slot with at most this many distinct values is treated as categorical.
MAX_CATEGORIES = 20


def feature_columns(df: DataFrame, extra_excluded: tuple[str, ...] = ()) -> list[str]:
    """Model inputs: every column except the excluded ones, in table order."""
    skip = set(EXCLUDED) | set(extra_excluded)
    return [c for c in df.columns if c not in skip]


def assembler(inputs: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")


def assemble(df: DataFrame) -> DataFrame:
    """Add ``features`` (vector) and ``features_array`` (array of doubles)."""
    out = assembler(feature_columns(df)).transform(df)
    return out.withColumn("features_array", vector_to_array("features"))


def duration_pipeline(inputs: list[str], seed: int = 1) -> Pipeline:
    indexer = VectorIndexer(
        inputCol="features", outputCol="indexedFeatures", maxCategories=MAX_CATEGORIES, handleInvalid="keep"
    )
    gbt = GBTRegressor(featuresCol="indexedFeatures", labelCol="label", predictionCol="prediction", seed=seed, **GBT_PARAMS)
    return Pipeline(stages=[assembler(inputs), indexer, gbt])


def fit(train: DataFrame, seed: int = 1) -> PipelineModel:
    inputs = feature_columns(train)
    return duration_pipeline(inputs, seed).fit(train.withColumn("label", F.col("label").cast("double")))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows; ``label`` keeps its type, ``prediction`` is in seconds."""
    return model.transform(rows)


def rmse(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: ``rows`` with a label and ``rmse`` of prediction against it."""
    scored = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.pow(F.col(prediction).cast("double") - F.col(label).cast("double"), 2)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))


def input_names(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def tree_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree of the ensemble: weight, depth and node count."""
    gbt = model.stages[-1]
    rows = [(i, float(w), int(t.depth), int(t.numNodes)) for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int")


def importance_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Non-zero feature importances by slot and input name, in slot order."""
    names = input_names(model)
    imp = model.stages[-1].featureImportances
    rows = [(i, names[i], float(imp[i])) for i in range(len(names)) if imp[i] != 0.0]
    return spark.createDataFrame(rows, "slot int, name string, importance double")


def category_table(spark: SparkSession, indexer_model, names: list[str]) -> DataFrame:
    """One row per categorical slot and value with its ordinal index."""
    rows = [
        (int(slot), names[slot], float(value), int(index))
        for slot, mapping in sorted(indexer_model.categoryMaps.items())
        for value, index in sorted(mapping.items())
    ]
    return spark.createDataFrame(rows, "slot int, name string, value double, category_index int")


def fit_categories(assembled: DataFrame):
    """Fit only the category detector on assembled rows."""
    return VectorIndexer(inputCol="features", outputCol="indexedFeatures", maxCategories=MAX_CATEGORIES, handleInvalid="keep").fit(
        assembled
    )
