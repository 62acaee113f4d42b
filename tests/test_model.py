import math

import pytest
from pyspark.ml.feature import VectorAssembler

from nearmiss.ml import model as M


def test_category_detection(spark):
    rows = [(float([-1, 0, 3][i % 3]), float(i % 20), float(i % 21), 1.0) for i in range(420)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    assembled = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    cats = {(r.slot, r.value): r.category_index for r in M.category_table(spark, M.fit_categories(assembled), ["a", "b", "c"]).collect()}
    assert cats[(0, -1.0)] == 1 and cats[(0, 0.0)] == 0 and cats[(0, 3.0)] == 2
    assert sum(1 for s, _ in cats if s == 1) == 20
    assert not [s for s, _ in cats if s == 2]


def test_unseen_category_is_scored(spark):
    train = spark.createDataFrame([(float(i % 3), float(i), float(i % 3) * 10.0) for i in range(60)], "a double, b double, label double")
    fitted = M.duration_pipeline(["a", "b"]).fit(train)
    new = spark.createDataFrame([(7.0, 3.0, 0.0)], "a double, b double, label double")
    assert fitted.transform(new).first().prediction is not None
