"""The library's expressions against Spark ML's own transformers on the
same rows, where both define the same result."""

import math

import pytest
from pyspark.ml.feature import  StringIndexer, Tokenizer
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from featurekit.functions.text import tokenize
from featurekit.operators.labels import label_dictionary
from featurekit.sources.tables import read_table


def _close(a, b):
    return all((math.isnan(x) and math.isnan(y)) or x == pytest.approx(y, rel=1e-12, abs=1e-12) for x, y in zip(a, b))


def test_tokenizer_matches_ml(spark, sf001):
    docs = read_table(spark, sf001, "sentences").where(F.col("sentence").isNotNull()).select("sentence_id", "sentence")
    ml = Tokenizer(inputCol="sentence", outputCol="ml").transform(docs)
    rows = ml.select("ml", tokenize("sentence").alias("ours")).collect()
    assert all(r.ml == r.ours for r in rows)


def test_label_index_matches_string_indexer(spark, sf001):
    s = read_table(spark, sf001, "specimens").dropDuplicates(["specimen_id"]).where(F.col("class").isNotNull())
    model = StringIndexer(inputCol="class", outputCol="idx", stringOrderType="frequencyDesc").fit(s)
    ml = {label: float(i) for i, label in enumerate(model.labels)}
    ours = {r["class"]: r.class_index for r in label_dictionary(s, "class").collect()}
    assert ours == ml
