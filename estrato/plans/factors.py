"""Which factors go with literacy when the others are equal.

States differ in their networks, and networks in their states, so plain rates mix the two. A logistic
regression over all student records estimates every factor together. Students only enter as counts per
combination of factor values, so the fit does not read them again."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.numeric import label_flag
from estrato.plans import silver
from estrato.plans.indicators import with_state
from estrato.plans.schema import YES
from estrato.session import work_dir
from estrato.sources import lake
from estrato.sources.tables import read_source

FACTORS = ["sigla_uf", "rede", "ano"]
#: Weight of the sum of squared coefficients, which keeps values with few students near the others.
SHRINKAGE = 0.0005
RESULT = "fator string, valor string, linhas bigint, razao_chances double"


def _as_value(factor: str) -> Column:
    """A factor value as text that tells null from every other value."""
    return F.coalesce(F.concat(F.lit("="), F.col(factor).cast("string")), F.lit("null"))


def factor_odds(students: DataFrame, factors: list[str], outcome: Column) -> DataFrame:
    """Per factor and value: its rows and how its odds of ``outcome`` (1 or 0) compare with the factor's average.

    The ratios of one factor multiply to 1. They are null when all rows have the same outcome. Null is a value
    like any other; no rows give no result."""
    spark = students.sparkSession
    path = f"{work_dir(spark, 'factors')}/counts"
    values = students.select(*[_as_value(f).alias(f"value{k}") for k, f in enumerate(factors)], outcome.cast("double").alias("label"))
    names = values.columns[:-1]
    lake.write_table(values.groupBy(*names, "label").agg(F.count(F.lit(1)).cast("double").alias("times")), path)
    counts = lake.read_table(spark, path)
    outcomes = counts.select("label").distinct().count()
    if not outcomes:
        return spark.createDataFrame([], RESULT)

    places = [f"place{k}" for k in range(len(factors))]
    indexer = StringIndexer(inputCols=names, outputCols=places, stringOrderType="alphabetAsc").fit(counts)
    known = [(factor, value) for factor, labels in zip(factors, indexer.labelsArray) for value in labels]
    ratios: list[float | None] = [None] * len(known)
    if outcomes > 1:
        flags = [f"flags{k}" for k in range(len(factors))]
        indexed = indexer.transform(counts)
        encoded = OneHotEncoder(inputCols=places, outputCols=flags, dropLast=False).fit(indexed).transform(indexed)
        examples = VectorAssembler(inputCols=flags, outputCol="features").transform(encoded)
        # Spark halves the penalty.
        fit = LogisticRegression(weightCol="times", regParam=2 * SHRINKAGE, standardization=False, tol=1e-12, maxIter=1000).fit(examples)
        ratios = [math.exp(c) for c in fit.coefficients]
    odds = spark.createDataFrame(
        [(factor, value, ratio) for (factor, value), ratio in zip(known, ratios)], "fator string, value string, razao_chances double"
    )
    rows = counts.select("times", F.inline(F.array(*[
        F.struct(F.lit(factor).alias("fator"), F.col(name).alias("value")) for factor, name in zip(factors, names)
    ]))).groupBy("fator", "value").agg(F.sum("times").cast("long").alias("linhas"))
    valor = F.when(F.col("value") != "null", F.substr("value", F.lit(2)))
    return rows.join(odds, ["fator", "value"]).select("fator", valor.alias("valor"), "linhas", "razao_chances")


def literacy_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Odds of being literate by state, school network and year, estimated together from all student records."""
    students = with_state(silver.clean_students(spark, source_dir), read_source(spark, source_dir, "diretorio_municipio"))
    return factor_odds(students, FACTORS, label_flag("alfabetizado", YES))
