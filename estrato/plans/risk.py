"""Risk of missing the literacy target: a logistic regression trained with Spark ML on
municipal indicators and targets, scoring every municipality.

Each example is a (municipality, year Y) whose outcome is known: features come from year
Y - 1 (computed rate, published rate and Portuguese score, level shares, the year's target and
its gap to the previous rate) and the label is whether the rate computed for Y fell short of
the target for Y. The model then scores every municipality's latest year against the next
year's target. Training and scoring are distributed; only the fitted coefficients reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.functions.text import zero_pad_key
from estrato.plans import gold
from estrato.plans.schema import LEVELS
from estrato.plans.targets import target_for_year
from estrato.session import work_dir
from estrato.sources import lake
from estrato.sources.tables import read_source

FEATURES = ["taxa", "taxa_publicada", "media_portugues", *LEVELS, "meta_seguinte", "distancia_meta"]


def municipal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (municipality, year): computed rate, published indicators averaged over networks
    and the next year's target (largest over networks)."""
    indicator = gold.rate_by_municipality_year(spark, source_dir).filter(
        F.col("id_municipio").isNotNull() & F.col("ano").isNotNull()
    ).select("id_municipio", "ano", F.col("taxa_alfabetizacao_calculada").alias("taxa"))
    published = read_source(spark, source_dir, "municipio").withColumn(
        "id_municipio", zero_pad_key(F.col("id_municipio"))
    ).groupBy("id_municipio", "ano").agg(
        F.avg("taxa_alfabetizacao").alias("taxa_publicada"),
        F.avg("media_portugues").alias("media_portugues"),
        *[F.avg(c).alias(c) for c in LEVELS],
    )
    targets = read_source(spark, source_dir, "meta_alfabetizacao_municipio").withColumn(
        "id_municipio", zero_pad_key(F.col("id_municipio"))
    )
    next_target = targets.groupBy("id_municipio", "ano").agg(
        F.max(target_for_year(F.col("ano") + 1)).alias("meta_seguinte")
    )
    feats = indicator.join(published, ["id_municipio", "ano"], "left").join(
        next_target, ["id_municipio", "ano"], "left"
    )
    return feats.withColumn("distancia_meta", F.col("meta_seguinte") - F.col("taxa"))


def training_examples(features: DataFrame) -> DataFrame:
    """Examples with a known outcome: next year's computed rate below next year's target."""
    outcome = features.select(
        "id_municipio", (F.col("ano") - 1).alias("ano"), F.col("taxa").alias("taxa_seguinte")
    )
    joined = features.join(outcome, ["id_municipio", "ano"], "inner").filter(
        F.col("meta_seguinte").isNotNull()
    )
    return joined.withColumn(
        "label", (F.col("taxa_seguinte") < F.col("meta_seguinte")).cast("double")
    )


def risk_pipeline() -> Pipeline:
    """Impute missing features by their mean, scale, and fit a regularised logistic model."""
    imputed = [f"{c}_imp" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def fitted_probability(model: PipelineModel) -> Column:
    """The model's probability as one expression over the feature columns, so that scoring needs no
    model object on the executors."""
    imputer, _, scaler, logistic = model.stages
    means = imputer.surrogateDF.first()
    score = F.lit(float(logistic.intercept))
    for name, weight, spread in zip(FEATURES, logistic.coefficients, scaler.std):
        if spread:
            value = F.coalesce(F.nanvl(F.col(name), F.lit(None).cast("double")), F.lit(float(means[name])))
            score = score + value * F.lit(float(weight / spread))
    return 1 / (1 + F.exp(-score))


def fit_and_score(examples: DataFrame, features: DataFrame) -> DataFrame:
    """Fit the model on ``examples`` and add ``prob_nao_atingir`` to ``features``; rows without a
    target for the next year get none."""
    as_double = {c: F.col(c).cast("double") for c in FEATURES}
    model = risk_pipeline().fit(examples.withColumns(as_double))
    known = F.col("meta_seguinte").isNotNull()
    return features.withColumns(as_double).withColumn("prob_nao_atingir", F.when(known, fitted_probability(model)))


def municipality_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every directory municipality's latest year, scored with the probability of missing next
    year's target. A municipality without such a target has no probability."""
    features = municipal_features(spark, source_dir)
    known = read_source(spark, source_dir, "diretorio_municipio").select(
        zero_pad_key(F.col("id_municipio")).alias("id_municipio")
    )
    # Fitting reads the features many times, so the students are aggregated once and the result is stored.
    path = work_dir(spark, "risk-features")
    lake.write_table(features.join(known.distinct(), "id_municipio", "left_semi"), path)
    features = lake.read_table(spark, path)
    latest = features.groupBy("id_municipio").agg(F.max("ano").alias("ano"))
    scored = fit_and_score(training_examples(features), features.join(latest, ["id_municipio", "ano"]))
    return scored.select(
        "id_municipio", "ano", "taxa", "meta_seguinte", "prob_nao_atingir",
        (F.col("prob_nao_atingir") > 0.5).alias("previsao_nao_atingir"),
    )
