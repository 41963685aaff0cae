"""Model training, scoring and evaluation on ``pyspark.ml``.

Every function is table in, table out: the estimator is fitted on a
DataFrame (distributed by Spark's own solvers), and results -- metrics,
coefficients, assignments -- come back as DataFrames. Nothing here
implements a solver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LinearSVC, LogisticRegression, MultilayerPerceptronClassifier,
    NaiveBayes, RandomForestClassifier)
from pyspark.ml.clustering import LDA, BisectingKMeans, GaussianMixture, KMeans, PowerIterationClustering
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator, MulticlassClassificationEvaluator)
from pyspark.ml.feature import (
    PCA, BucketedRandomProjectionLSH, CountVectorizer, CountVectorizerModel, HashingTF,
    OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler, Word2Vec)
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    AFTSurvivalRegression, GBTRegressor, GeneralizedLinearRegression, IsotonicRegression,
    LinearRegression)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import whitespace_tokens
from contrail.operators.factors import best_unknown, factorise, number_ratings
from contrail.operators.flights import completed_flights
from contrail.operators.ranking import global_rank

NUMERIC = ["dep_delay", "distance", "hour", "month", "day_of_week"]
CATEGORICAL = ["carrier", "origin"]


# ------------------------------------------------------------- flight data ---

def delay_examples(fl: DataFrame, *more: Column) -> DataFrame:
    """Completed flights with the model columns: label (arr_del15), target (arr_delay), features, and ``more``."""
    return (completed_flights(fl)
            .select("flight_date", "carrier", "origin", "dep_delay", "distance", "month",
                    "day_of_week", "arr_delay", "arr_del15",
                    F.floor(F.col("crs_dep_time") / 100).cast("double").alias("hour"),
                    (F.col("flight_date") < F.lit("2008-01-01").cast("date")).alias("_train"), *more))


def split_by_year(examples: DataFrame, label: str = "arr_del15") -> tuple[DataFrame, DataFrame]:
    """Train on flights before 2008, test on 2008 and later; rows without a label are left out."""
    labelled = examples.filter(F.col(label).isNotNull())
    return labelled.filter(F.col("_train")), labelled.filter(~F.col("_train"))


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, computed once for all that is done with it inside the block."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` in parts of at most about ``rows``.

    Trees keep every flight as one number per feature and read a whole part in one task;
    flights are so small in their files that a part read from them can hold millions.
    """
    parts = df.count() // rows + 1
    return df.repartition(parts) if parts > df.rdd.getNumPartitions() else df


def feature_stages(categorical: bool = True, standardise: bool = False) -> list:
    """Feature pipeline: numeric columns, optional one-hot categories, optional standardising."""
    stages: list = []
    inputs = list(NUMERIC)
    if categorical:
        for c in CATEGORICAL:
            stages += [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep"),
                       OneHotEncoder(inputCol=f"_{c}_i", outputCol=f"_{c}_v", handleInvalid="keep")]
            inputs.append(f"_{c}_v")
    out = "_raw" if standardise else "features"
    stages.append(VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep"))
    if standardise:
        stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True))
    return stages


def _binary_metrics(pred: DataFrame, score: str, with_pr: bool = True) -> DataFrame:
    """test_rows, auc_roc, [auc_pr,] accuracy of a binary test set, which is scored once for all of them."""
    pred = pred.select("arr_del15", "prediction", score).persist()
    areas = {"auc_roc": "areaUnderROC"} | ({"auc_pr": "areaUnderPR"} if with_pr else {})
    values = [BinaryClassificationEvaluator(labelCol="arr_del15", rawPredictionCol=score, metricName=m).evaluate(pred)
              for m in areas.values()]
    rows, accuracy = pred.agg(F.count("*"), F.avg((F.col("prediction") == F.col("arr_del15")).cast("double"))).first()
    pred.unpersist()
    return pred.sparkSession.createDataFrame(
        [(rows, *values, accuracy)], ", ".join(["test_rows long", *(f"{a} double" for a in areas), "accuracy double"]))


def logistic_delay_classifier(fl: DataFrame, model_path: str | None = None,
                              scores_path: str | None = None) -> DataFrame:
    """Regularised logistic model of late arrival; held-out 2008 metrics.

    The fitted pipeline is saved and reloaded before scoring when
    ``model_path`` is given; per-flight probabilities go to ``scores_path``.
    """
    train, test = split_by_year(delay_examples(fl))
    # The penalty applies to the coefficients as they are: standardising first
    # would shrink the penalty on rare one-hot airports and let them overfit.
    lr = LogisticRegression(labelCol="arr_del15", featuresCol="features", regParam=0.01,
                            elasticNetParam=0.0, standardization=False)
    model = Pipeline(stages=[*feature_stages(), lr]).fit(train)
    if model_path:
        model.write().save(model_path)
        model = PipelineModel.load(model_path)
    pred = model.transform(test)
    if scores_path:
        (pred.select("flight_date", "carrier", "origin", "arr_del15",
                     F.get(vector_to_array("probability"), 1).alias("probability"))
             .write.parquet(scores_path))
    return _binary_metrics(pred, "probability")


def forest_delay_classifier(fl: DataFrame) -> DataFrame:
    """Random forest (10 trees, depth 5) of late arrival; held-out AUC and accuracy."""
    train, test = split_by_year(delay_examples(fl))
    # Every split may use every feature: with hundreds of one-hot slots a random
    # subset would rarely offer the departure delay, the dominant signal.
    rf = RandomForestClassifier(labelCol="arr_del15", numTrees=10, maxDepth=5, seed=1,
                                featureSubsetStrategy="all")
    pred = Pipeline(stages=[*feature_stages(), rf]).fit(spread(train)).transform(test)
    return _binary_metrics(pred, "probability", with_pr=False)


def tree_delay_classifier(fl: DataFrame) -> DataFrame:
    """One Gini decision tree of depth 5; held-out accuracy and node count."""
    train, test = split_by_year(delay_examples(fl))
    dt = DecisionTreeClassifier(labelCol="arr_del15", maxDepth=5, impurity="gini", seed=1)
    model = Pipeline(stages=[*feature_stages(), dt]).fit(spread(train))
    nodes = model.stages[-1].numNodes
    pred = model.transform(test)
    return pred.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.avg((F.col("prediction") == F.col("arr_del15")).cast("double")).alias("accuracy"),
                    F.lit(nodes).cast("int").alias("nodes"))


def svm_delay_classifier(fl: DataFrame) -> DataFrame:
    """Linear hinge-loss classifier on standardised numeric features; AUC of the margin."""
    train, test = split_by_year(delay_examples(fl))
    svc = LinearSVC(labelCol="arr_del15", maxIter=10, regParam=0.1)
    pred = Pipeline(stages=[*feature_stages(categorical=False, standardise=True), svc]
                    ).fit(train).transform(test)
    return _binary_metrics(pred, "rawPrediction", with_pr=False)


def perceptron_delay_classifier(fl: DataFrame) -> DataFrame:
    """Feed-forward network 5-5-4-2 on standardised numeric features; held-out accuracy."""
    train, test = split_by_year(delay_examples(fl))
    mlp = MultilayerPerceptronClassifier(labelCol="arr_del15", layers=[5, 5, 4, 2], maxIter=100,
                                         seed=1234)
    pred = Pipeline(stages=[*feature_stages(categorical=False, standardise=True), mlp]
                    ).fit(train).transform(test)
    return pred.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.avg((F.col("prediction") == F.col("arr_del15")).cast("double")).alias("accuracy"))


def _regression_metrics(pred: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """test_rows and the named error metrics of a scored test set, in one aggregate."""
    y, p = F.col("arr_delay"), F.col("prediction")
    mse = F.avg((y - p) * (y - p))
    columns = {"rmse": F.sqrt(mse), "mse": mse, "mae": F.avg(F.abs(y - p)), "r2": 1 - mse / F.var_pop(y),
               "explained_variance": F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)}
    return pred.agg(F.count("*").alias("test_rows"), *[columns[m].alias(m) for m in metrics])


def linear_delay_regression(fl: DataFrame, coefficients_path: str | None = None) -> DataFrame:
    """Elastic-net linear model of arrival delay; held-out error metrics."""
    train, test = split_by_year(delay_examples(fl), label="arr_delay")
    lr = LinearRegression(labelCol="arr_delay", regParam=0.3, elasticNetParam=0.8)
    model = Pipeline(stages=[*feature_stages(categorical=False), lr]).fit(train)
    if coefficients_path:
        lm = model.stages[-1]
        rows = [("intercept", float(lm.intercept))] + [
            (n, float(c)) for n, c in zip(NUMERIC, lm.coefficients.toArray())]
        fl.sparkSession.createDataFrame(rows, "feature string, coefficient double") \
            .write.parquet(coefficients_path)
    return _regression_metrics(model.transform(test),
                               ["rmse", "mse", "mae", "r2", "explained_variance"])


def boosted_delay_regression(fl: DataFrame) -> DataFrame:
    """Gradient-boosted trees (10 iterations) of arrival delay; held-out RMSE and R^2.

    The trees model the delay gained or recovered en route (arr_delay -
    dep_delay) and the prediction adds the departure delay back. Trees
    predict constants per leaf, so they cannot follow the arrival delay of
    rare extreme departures (kept in the data as real flights); the en-route
    gain has no such range.
    """
    train, test = split_by_year(delay_examples(fl), label="arr_delay")
    gain = F.col("arr_delay") - F.col("dep_delay")
    gbt = GBTRegressor(labelCol="_gain", predictionCol="_gain_pred", maxIter=10, seed=1)
    model = Pipeline(stages=[*feature_stages(categorical=False), gbt]).fit(spread(train.withColumn("_gain", gain)))
    pred = model.transform(test).withColumn("prediction", F.col("_gain_pred") + F.col("dep_delay"))
    return _regression_metrics(pred, ["rmse", "r2"])


def gaussian_glm(fl: DataFrame, fit_path: str | None = None) -> DataFrame:
    """OLS of arrival delay on departure delay and distance with errors, t and p values."""
    ex = completed_flights(fl)
    v = VectorAssembler(inputCols=["dep_delay", "distance"], outputCol="features").transform(ex)
    glm = GeneralizedLinearRegression(family="gaussian", link="identity", labelCol="arr_delay",
                                      regParam=0.0).fit(v)
    s = glm.summary
    coef = [float(glm.intercept)] + [float(c) for c in glm.coefficients]
    se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    order = [len(se) - 1] + list(range(len(se) - 1))
    rows = [(name, coef[i], float(se[j]), float(tv[j]), float(pv[j]))
            for i, (name, j) in enumerate(zip(["intercept", "dep_delay", "distance"], order))]
    spark = fl.sparkSession
    if fit_path:
        spark.createDataFrame([(float(s.deviance), float(s.nullDeviance), float(s.aic))],
                              "deviance double, null_deviance double, aic double").write.parquet(fit_path)
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, "
                                       "t_value double, p_value double")


def isotonic_delay_fit(fl: DataFrame) -> DataFrame:
    """Non-decreasing least-squares fit of arrival delay on departure delay, per distinct x."""
    ex = completed_flights(fl)
    v = VectorAssembler(inputCols=["dep_delay"], outputCol="features").transform(ex)
    model = IsotonicRegression(labelCol="arr_delay", featuresCol="features", isotonic=True).fit(v)
    xs = ex.select("dep_delay").distinct()
    xv = VectorAssembler(inputCols=["dep_delay"], outputCol="features").transform(xs)
    return model.transform(xv).select("dep_delay", F.col("prediction").alias("fitted"))


def cancellation_reason_models(fl: DataFrame) -> DataFrame:
    """One-vs-rest logistic and multinomial naive Bayes for the cancellation code; multiclass metrics."""
    rows = fl.filter((F.col("cancelled").cast("double") == 1) & F.col("cancellation_code").isNotNull())
    rows = rows.select("flight_date", "carrier", "origin", "cancellation_code",
                       F.col("month").cast("string").alias("month_c"),
                       F.col("day_of_week").cast("string").alias("dow_c"))
    stages = [StringIndexer(inputCol="cancellation_code", outputCol="label")]
    cats = ["carrier", "origin", "month_c", "dow_c"]
    for c in cats:
        stages += [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"_{c}_i", outputCol=f"_{c}_v", handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=[f"_{c}_v" for c in cats], outputCol="features"))
    prep = Pipeline(stages=stages).fit(rows)
    data = prep.transform(rows)
    train = data.filter(F.col("flight_date") < F.lit("2008-01-01").cast("date"))
    test = data.filter(F.col("flight_date") >= F.lit("2008-01-01").cast("date"))
    classes = len(prep.stages[0].labels)
    spark = fl.sparkSession
    predictions = {"one_vs_rest": one_vs_rest(train, test, classes),
                   "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
                   .transform(test)}
    out = []
    metric_names = {"accuracy": "accuracy", "weighted_precision": "weightedPrecision",
                    "weighted_recall": "weightedRecall", "weighted_f1": "weightedFMeasure",
                    "weighted_false_positive_rate": "weightedFalsePositiveRate"}
    for name, pred in predictions.items():
        pred = pred.select("label", "prediction").persist()
        n = pred.count()
        vals = [MulticlassClassificationEvaluator(metricName=m, beta=1.0).evaluate(pred) if n else None
                for m in metric_names.values()]
        pred.unpersist()
        out.append((name, n, *vals))
    return spark.createDataFrame(out, "model string, test_rows bigint, accuracy double, "
                                      "weighted_precision double, weighted_recall double, "
                                      "weighted_f1 double, weighted_false_positive_rate double")


def one_vs_rest(train: DataFrame, test: DataFrame, classes: int, max_iter: int = 50) -> DataFrame:
    """One binary logistic model per class (that class against the rest); predict the most probable.

    Each class's model is fitted on the whole training table with a 0/1
    label. Test rows are scored from the fitted coefficients with column
    expressions (sigmoid of the margin), and the class with the highest
    probability is the ``prediction``. Classes are label indices 0..classes-1.
    """
    x = vector_to_array("features")
    probs = []
    for c in range(classes):
        binary = train.withColumn("_y", (F.col("label") == c).cast("double"))
        model = LogisticRegression(maxIter=max_iter, labelCol="_y", featuresCol="features").fit(binary)
        w = F.array(*[F.lit(float(v)) for v in model.coefficients.toArray()])
        margin = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(float(model.intercept)),
                             lambda acc, v: acc + v)
        probs.append(1 / (1 + F.exp(-margin)))
    best = F.greatest(*probs) if len(probs) > 1 else probs[0]
    pred = F.array_position(F.array(*probs), best) - 1
    return test.withColumn("prediction", pred.cast("double"))


def survival_fit(fl: DataFrame, quantiles: Sequence[float] = (0.3, 0.6),
                 predictions_path: str | None = None) -> DataFrame:
    """Accelerated failure time model of flight duration, diverted flights censored.

    Time is the minutes in the air-and-taxi interval: scheduled elapsed time
    plus the arrival delay for completed flights (event observed), and
    scheduled elapsed time plus the departure delay for diverted flights
    (censored: they were still flying). Durations that are not positive are
    not valid times and are left out. Returns coefficients, intercept and
    scale; quantiles of each flight's time go to ``predictions_path``.
    """
    done = completed_flights(fl).select(
        (F.col("crs_elapsed_time") + F.col("arr_delay")).alias("label"), F.lit(1.0).alias("censor"),
        "distance", "dep_delay")
    div = (fl.filter((F.col("diverted").cast("double") == 1) & F.col("dep_delay").isNotNull())
             .select((F.col("crs_elapsed_time") + F.col("dep_delay")).alias("label"),
                     F.lit(0.0).alias("censor"), "distance", "dep_delay"))
    data = done.unionByName(div).filter(F.col("label") > 0)
    v = VectorAssembler(inputCols=["distance", "dep_delay"], outputCol="features").transform(data)
    aft = AFTSurvivalRegression(quantileProbabilities=list(quantiles), quantilesCol="quantiles")
    model = aft.fit(v)
    if predictions_path:
        (model.transform(v).select("label", "censor", "prediction",
                                   vector_to_array("quantiles").alias("quantiles"))
              .write.parquet(predictions_path))
    rows = [("intercept", float(model.intercept)), ("scale", float(model.scale))] + [
        (n, float(c)) for n, c in zip(["distance", "dep_delay"], model.coefficients)]
    return fl.sparkSession.createDataFrame(rows, "term string, value double")


# ------------------------------------------------------------- clustering ---

def kmeans_clusters(profiles: DataFrame, k: int = 4, seed: int = 1,
                    centres_path: str | None = None) -> DataFrame:
    """k-means on standardised profiles: cluster and Euclidean distance to its centre."""
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(profiles)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    out = model.transform(profiles)
    arr = vector_to_array("features")
    centre = F.get(F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres]), F.col("prediction"))
    dist = F.sqrt(F.aggregate(F.zip_with(arr, centre, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    if centres_path:
        spark = profiles.sparkSession
        spark.createDataFrame([(i, c, float(model.summary.trainingCost)) for i, c in enumerate(centres)],
                              "cluster int, centre array<double>, total_cost double").write.parquet(centres_path)
    return out.select("airport", F.col("prediction").cast("int").alias("cluster"), dist.alias("distance"))


def bisecting_clusters(profiles: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Top-down bisecting k-means; cluster per airport."""
    model = BisectingKMeans(k=k, seed=seed).fit(profiles)
    return model.transform(profiles).select("airport", F.col("prediction").cast("int").alias("cluster"))


def gaussian_mixture(profiles: DataFrame, k: int = 3, seed: int = 1,
                     params_path: str | None = None) -> DataFrame:
    """Gaussian mixture with full covariances: soft probabilities and the hard assignment."""
    model = GaussianMixture(k=k, seed=seed).fit(profiles)
    if params_path:
        g = model.gaussiansDF.toPandas()
        rows = [(i, float(w), [float(x) for x in g["mean"][i]],
                 [float(x) for x in g["cov"][i].toArray().ravel()]) for i, w in enumerate(model.weights)]
        profiles.sparkSession.createDataFrame(
            rows, "component int, weight double, mean array<double>, covariance array<double>"
        ).write.parquet(params_path)
    return model.transform(profiles).select(
        "airport", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").alias("probability"))


def power_iteration_clusters(fl: DataFrame, k: int = 3, iterations: int = 20) -> DataFrame:
    """Spectral clustering of airports on the symmetric route-count graph.

    Airports get dense integer ids from a distributed rank; each unordered
    pair appears once with the flights in both directions as its weight.
    """
    a = F.least("origin", "dest")
    b = F.greatest("origin", "dest")
    w = (fl.filter(F.col("origin") != F.col("dest"))
           .groupBy(a.alias("a"), b.alias("b")).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    nodes = w.select(F.explode(F.array("a", "b")).alias("airport")).distinct()
    ids = global_rank(nodes, [F.asc("airport")], rank_col="id").select(
        "airport", F.col("id").cast("long").alias("id"))
    edges = (w.join(ids.select(F.col("airport").alias("a"), F.col("id").alias("src")), "a")
              .join(ids.select(F.col("airport").alias("b"), F.col("id").alias("dst")), "b")
              .select("src", "dst", "weight"))
    pic = PowerIterationClustering(k=k, maxIter=iterations, weightCol="weight")
    assigned = pic.assignClusters(edges)
    return assigned.join(ids, "id").select("airport", F.col("cluster").cast("int").alias("cluster"))


# ----------------------------------------------------------- text models ---

def token_column(docs: DataFrame, col: str = "text") -> DataFrame:
    return docs.withColumn("tokens", whitespace_tokens(F.lower(F.col(col))))


def topics(docs: DataFrame, vocab: list[str], k: int = 10, iterations: int = 10, seed: int = 1,
           mixture_path: str | None = None) -> tuple[DataFrame, float, float]:
    """LDA topics over term counts of a fixed vocabulary: top 10 terms per topic.

    Returns (topic terms, log-likelihood, log-perplexity); each document's
    topic mixture is written to ``mixture_path``.
    """
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features")
    # Every iteration reads the counts again, so the texts are tokenised once before.
    with kept(cv.transform(token_column(docs)).select("doc_id", "features")) as data:
        model = LDA(k=k, maxIter=iterations, seed=seed).fit(data)
        tokens = data.agg(F.sum(F.aggregate(vector_to_array("features"), F.lit(0.0), lambda total, n: total + n))).first()[0]
        ll = float(model.logLikelihood(data))
        lp = -ll / tokens if tokens else float("nan")
        if mixture_path:
            (model.transform(data).select("doc_id", vector_to_array("topicDistribution").alias("mixture"))
                  .write.parquet(mixture_path))
    desc = model.describeTopics(10)
    terms = F.array(*[F.lit(t) for t in vocab])
    out = (desc.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("r", "z"))
               .select(F.col("topic").cast("int").alias("topic"),
                       (F.col("r") + 1).cast("int").alias("term_rank"),
                       F.get(terms, F.col("z.termIndices")).alias("term"),
                       F.col("z.termWeights").alias("weight")))
    return out, ll, lp


def text_pipeline(features: int = 1000, reg: float = 0.001, iterations: int = 10) -> Pipeline:
    """Hash white-space tokens into ``features`` slots, then logistic regression."""
    return Pipeline(stages=[HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
                            LogisticRegression(maxIter=iterations, regParam=reg)])


def text_classifier(docs: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Train on labelled documents (label = quality), save, reload and score the unlabelled ones."""
    toks = token_column(docs).select("doc_id", "tokens")
    lab = labels.select("doc_id", F.col("quality").cast("double").alias("label"))
    train = toks.join(lab.filter(F.col("label").isNotNull()), "doc_id")
    text_pipeline().fit(train).write().save(model_path)
    model = PipelineModel.load(model_path)
    unlabelled = toks.join(lab.select("doc_id"), "doc_id", "left_anti")
    p = F.get(vector_to_array("probability"), 1)
    return model.transform(unlabelled).select("doc_id", p.alias("probability"),
                                              (p > 0.5).cast("int").alias("prediction"))


def tune_text_classifier(docs: DataFrame, labels: DataFrame, model_path: str | None = None,
                         features: Sequence[int] = (10, 100, 1000),
                         regs: Sequence[float] = (0.1, 0.01)) -> DataFrame:
    """3-fold cross-validated grid over hashed features and regularisation, scored by ROC AUC.

    The texts are tokenised and hashed once for each number of features; all fits read the vectors.
    """
    toks = token_column(docs).select("doc_id", "tokens")
    train = toks.join(labels.select("doc_id", F.col("quality").cast("double").alias("label"))
                      .filter(F.col("label").isNotNull()), "doc_id")
    hashers = {f"features_{n}": HashingTF(inputCol="tokens", outputCol=f"features_{n}", numFeatures=n) for n in features}
    lr = text_pipeline().getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.featuresCol, list(hashers)).addGrid(lr.regParam, list(regs)).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, numFolds=3, seed=1,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"))
    with kept(PipelineModel(list(hashers.values())).transform(train).select("label", *hashers)) as vectors:
        model = cv.fit(vectors)
    rows = [(hashers[pm[lr.featuresCol]].getNumFeatures(), float(pm[lr.regParam]), float(m))
            for pm, m in zip(grid, model.avgMetrics)]
    best = sorted(rows, key=lambda r: (-r[2], r[0], -r[1]))[0]
    if model_path:
        PipelineModel([hashers[model.bestModel.getFeaturesCol()], model.bestModel]).write().save(model_path)
    return docs.sparkSession.createDataFrame(
        [(f, r, m, (f, r) == best[:2]) for f, r, m in rows],
        "features int, reg double, mean_auc double, chosen boolean")


def word_vectors(docs: DataFrame, size: int = 100, min_count: int = 5, seed: int = 1) -> DataFrame:
    """Learn a vector for every word of the ``tokens`` arrays that occurs ``min_count`` times: word, vector (array).

    Training runs in as many tasks as the documents have partitions.
    """
    model = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol="tokens", outputCol="v",
                     numPartitions=docs.rdd.getNumPartitions()).fit(docs)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def mean_vectors(docs: DataFrame, vectors: DataFrame, block: int = 2048) -> DataFrame:
    """Each document's vector (doc_id, vector): the mean over its tokens that have one; without any, no row.

    Documents are dealt into blocks of about ``block``. A block gets the vector of each
    of its different words once, however often and in however many documents it occurs.
    """
    blocks = docs.count() // block + 1
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "tokens")
    words = texts.select(F.col("block").alias("b"), F.explode("tokens").alias("word")).distinct().join(vectors, "word")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, vector array<double>"
    return texts.groupBy("block").cogroup(words.groupBy("b")).applyInArrow(_mean_of_block, schema)


def _mean_of_block(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The mean vectors of one block's documents; rows with the same doc_id count as one document."""
    ids, sums, counts = pc.unique(texts["doc_id"]), {}, {}
    if words.num_rows:
        vectors = pc.list_flatten(words["vector"]).to_numpy().reshape(words.num_rows, -1)
        for place, tokens in zip(pc.index_in(texts["doc_id"], ids).to_pylist(), texts["tokens"].combine_chunks()):
            at = pc.index_in(tokens.values, words["word"].combine_chunks()).drop_null().to_numpy() if tokens.is_valid else ()
            if len(at):
                sums[place] = sums.get(place, 0) + vectors[at].sum(axis=0)
                counts[place] = counts.get(place, 0) + len(at)
    return pa.table({"doc_id": ids.take(pa.array(list(sums), pa.int64())),
                     "vector": pa.array([sums[i] / counts[i] for i in sums], pa.list_(pa.float64()))})


def word_neighbours(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each word's k nearest other words by cosine similarity, exactly; ties by word: word, rank, synonym, similarity.

    The vectors are compared block by block, so no task holds them all.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.when(length > 0, F.transform("vector", lambda x: x / length)).otherwise(F.col("vector"))
    words = global_rank(vectors.select("word", unit.alias("features")), [F.asc("word")], rank_col="id")
    names = words.select("id", "word")
    near = best_unknown(words, words, names.select(F.col("id").alias("row"), F.col("id").alias("column")), k)
    other = names.select(F.col("id").alias("column"), F.col("word").alias("synonym"))
    return near.join(names.withColumnRenamed("id", "row"), "row").join(other, "column").select(
        "word", "rank", "synonym", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("similarity"))


def recommend(ratings: DataFrame, user: str, item: str, rating: str, k: int = 10, rank: int = 10,
              iterations: int = 10, reg: float = 0.01, seed: int = 1) -> tuple[DataFrame, float]:
    """ALS recommendations: per user the k best items not yet rated; and held-out RMSE.

    Keys are mapped to dense integer ids first (a distributed rank), so keys of any size work.
    """
    data, users, items = number_ratings(ratings, user, item, rating)
    fit_part, held = data.randomSplit([0.8, 0.2], seed=seed)
    held_pred = factorise(fit_part, rank, iterations, reg, seed).transform(held)
    rmse = held_pred.agg(F.sqrt(F.avg(F.pow(F.col("_r") - F.col("prediction"), 2)))).first()[0]
    model = factorise(data, rank, iterations, reg, seed)
    top = best_unknown(model.userFactors, model.itemFactors, data.select(F.col("_u").alias("row"), F.col("_i").alias("column")), k)
    out = (top.join(users, F.col("row") == F.col("_u")).join(items, F.col("column") == F.col("_i"))
              .select(F.col(user), "rank", F.col(item), "score"))
    return out, float("nan") if rmse is None else rmse


def best_users(ratings: DataFrame, user: str, item: str, rating: str, k: int = 10) -> DataFrame:
    """Per item the k users most likely to want it among those who have not rated it: item, rank, user, score."""
    data, users, items = number_ratings(ratings, user, item, rating)
    model = factorise(data)
    top = best_unknown(model.itemFactors, model.userFactors, data.select(F.col("_i").alias("row"), F.col("_u").alias("column")), k)
    return (top.join(items, F.col("row") == F.col("_i")).join(users, F.col("column") == F.col("_u"))
               .select(F.col(item), "rank", F.col(user), "score"))


def frequent_sets(baskets: DataFrame, min_support: float, min_confidence: float,
                  rules_path: str | None = None) -> DataFrame:
    """FP-growth frequent item sets (support counted over all baskets) and association rules."""
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    model = fp.fit(baskets)
    total = baskets.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    if rules_path:
        model.associationRules.write.parquet(rules_path)
    return (model.freqItemsets.withColumn("_k", F.lit(1)).join(total, "_k")
            .select(F.sort_array("items").alias("items"), F.size("items").alias("size"),
                    F.col("freq").alias("baskets"), (F.col("freq") / F.col("_total")).alias("support")))


# ------------------------------------------------- similarity, projections ---

def euclidean_pairs(profiles: DataFrame, threshold: float = 1.0, bucket_length: float = 2.0,
                    tables: int = 3, seed: int = 1) -> tuple[DataFrame, object]:
    """Approximate pairs a < b within Euclidean ``threshold`` (random projection LSH)."""
    lsh = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes",
                                      bucketLength=bucket_length, numHashTables=tables, seed=seed)
    model = lsh.fit(profiles)
    pairs = model.approxSimilarityJoin(profiles, profiles, threshold, distCol="distance")
    out = (pairs.select(F.col("datasetA.airport").alias("a"), F.col("datasetB.airport").alias("b"),
                        "distance")
                .filter(F.col("a") < F.col("b")))
    return out, model


def jaccard_pairs(sets: DataFrame, key: Sequence[str], threshold: float = 0.6, bands: int = 20,
                  seed: int = 1) -> DataFrame:
    """Approximate pairs of distinct sets with Jaccard distance below ``threshold`` (min-hash LSH).

    Candidates agree in one of ``bands`` pairs of min-hashes: a single one is often
    that of a frequent word and would bring most sets together. The hashes are
    taken over the words themselves, so no vocabulary is built and every word
    counts. The distance is then computed exactly from the two sets.
    """
    def least_hash(number: int):
        return F.array_min(F.transform("set", lambda word: F.xxhash64(F.lit(seed), F.lit(number), word)))

    hashes = F.array(*[F.xxhash64(least_hash(2 * b), least_hash(2 * b + 1)) for b in range(bands)])
    banded = (sets.filter(F.size("set") > 0)
                  .select(F.struct(*key).alias("k"), "set", hashes.alias("h"))
                  .select("*", F.posexplode("h").alias("band", "hash")))
    a, b = banded.alias("a"), banded.alias("b")
    sa, sb = F.col("a.set"), F.col("b.set")
    # A pair counts in the first band that it shares. Sets of too different sizes cannot be close.
    earlier = F.array_position(F.zip_with("a.h", "b.h", lambda x, y: x == y), True) <= F.col("a.band")
    near = 1 - F.least(F.size(sa), F.size(sb)) / F.greatest(F.size(sa), F.size(sb)) < threshold
    # The tables are sorted and merged: one of them as a whole may not fit into memory.
    pairs = a.join(b.hint("merge"), (F.col("a.band") == F.col("b.band")) & (F.col("a.hash") == F.col("b.hash"))
                   & (F.col("a.k") < F.col("b.k")) & near & ~earlier)
    common = F.size(F.array_intersect(sa, sb))
    exact = 1 - common / (F.size(sa) + F.size(sb) - common)
    return (pairs.select(*[F.col(f"a.k.{c}").alias(f"a_{c}") for c in key],
                         *[F.col(f"b.k.{c}").alias(f"b_{c}") for c in key],
                         exact.alias("distance"))
                 .filter(F.col("distance") < threshold))


def principal_components(profiles: DataFrame, k: int = 2) -> tuple[DataFrame, list[float]]:
    """Projection of each (uncentred) profile on the top k principal components."""
    model = PCA(k=k, inputCol="features", outputCol="_pc").fit(profiles)
    arr = vector_to_array("_pc")
    out = model.transform(profiles).select("airport", *[F.get(arr, i).alias(f"pc{i + 1}")
                                                        for i in range(k)])
    return out, [float(x) for x in model.explainedVariance]


def singular_values(profiles: DataFrame, k: int = 3, v_path: str | None = None,
                    u_path: str | None = None) -> DataFrame:
    """Top k singular values of the profile matrix; V and the row-distributed U are written out.

    Uses the distributed ``IndexedRowMatrix`` (no DataFrame API exists for
    SVD); row indices are dense ranks so U rows map back to airports.
    """
    from pyspark.mllib.linalg import Vectors as OldVectors
    from pyspark.mllib.linalg.distributed import IndexedRow, IndexedRowMatrix

    spark = profiles.sparkSession
    ids = global_rank(profiles, [F.asc("airport")], rank_col="_id")
    rows = ids.select("_id", vector_to_array("features").alias("f")).rdd.map(
        lambda r: IndexedRow(int(r["_id"]), OldVectors.dense(r["f"])))
    svd = IndexedRowMatrix(rows).computeSVD(k, computeU=True)
    s = [float(x) for x in svd.s.toArray()]
    if v_path:
        v = svd.V.toArray()
        spark.createDataFrame([(i, [float(x) for x in v[i]]) for i in range(v.shape[0])],
                              "row int, v array<double>").write.parquet(v_path)
    if u_path:
        u = svd.U.rows.map(lambda r: (int(r.index), [float(x) for x in r.vector.toArray()]))
        (spark.createDataFrame(u, "_id long, u array<double>")
              .join(ids.select(F.col("_id").cast("long").alias("_id"), "airport"), "_id")
              .select("airport", "u").write.parquet(u_path))
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(s)], "idx int, singular_value double")


# ---------------------------------------------------------- multilabel ---

def multilabel_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Multilabel scores of predicted label sets against true sets.

    Document-averaged precision, recall, F1 and accuracy (an empty set
    scores 0), Hamming loss over the labels seen in either column, subset
    accuracy, per-label precision/recall/F1 and micro averages. Rows are
    (scope, label, metric, value); every figure is an aggregate, so the
    table of sets is never gathered in one place.
    """
    p = F.array_distinct(F.coalesce(F.col(prediction), F.array().cast("array<string>")))
    t = F.array_distinct(F.coalesce(F.col(label), F.array().cast("array<string>")))
    d = df.select(p.alias("p"), t.alias("t")).withColumn(
        "i", F.size(F.array_intersect("p", "t"))).withColumn("np", F.size("p")).withColumn("nt", F.size("t"))

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    labels_seen = (d.select(F.explode(F.array_union("p", "t")).alias("l")).distinct()
                    .agg(F.count(F.lit(1)).alias("_labels")))
    doc = d.agg(F.count(F.lit(1)).alias("_docs"),
                F.avg(ratio(F.col("i"), F.col("np"))).alias("precision"),
                F.avg(ratio(F.col("i"), F.col("nt"))).alias("recall"),
                F.avg(ratio(2 * F.col("i"), F.col("np") + F.col("nt"))).alias("f1"),
                F.avg(ratio(F.col("i"), F.size(F.array_union("p", "t")))).alias("accuracy"),
                F.avg(((F.col("np") == F.col("i")) & (F.col("nt") == F.col("i"))).cast("double"))
                .alias("subset_accuracy"),
                F.sum(F.col("np") + F.col("nt") - 2 * F.col("i")).alias("_wrong"),
                F.sum("i").alias("_tp"), F.sum(F.col("np") - F.col("i")).alias("_fp"),
                F.sum(F.col("nt") - F.col("i")).alias("_fn"))
    g = doc.withColumn("_k", F.lit(1)).join(labels_seen.withColumn("_k", F.lit(1)), "_k")
    g = (g.withColumn("hamming_loss", ratio(F.col("_wrong"), F.col("_docs") * F.col("_labels")))
          .withColumn("micro_precision", ratio(F.col("_tp"), F.col("_tp") + F.col("_fp")))
          .withColumn("micro_recall", ratio(F.col("_tp"), F.col("_tp") + F.col("_fn")))
          .withColumn("micro_f1", ratio(2 * F.col("_tp"), 2 * F.col("_tp") + F.col("_fp") + F.col("_fn"))))
    overall_names = ["precision", "recall", "f1", "accuracy", "hamming_loss", "subset_accuracy"]
    micro_names = ["micro_precision", "micro_recall", "micro_f1"]
    overall = g.select(F.explode(F.array(*[
        F.struct(F.lit("documents" if n in overall_names else "micro").alias("scope"),
                 F.lit(None).cast("string").alias("label"), F.lit(n).alias("metric"),
                 F.col(n).cast("double").alias("value")) for n in overall_names + micro_names])).alias("r"))
    per = (d.select(F.explode(F.array_union("p", "t")).alias("label"), "p", "t")
            .groupBy("label")
            .agg(F.count(F.when(F.array_contains("p", F.col("label")) & F.array_contains("t", F.col("label")), 1)).alias("tp"),
                 F.count(F.when(F.array_contains("p", F.col("label")) & ~F.array_contains("t", F.col("label")), 1)).alias("fp"),
                 F.count(F.when(~F.array_contains("p", F.col("label")) & F.array_contains("t", F.col("label")), 1)).alias("fn")))
    per_rows = per.select(F.explode(F.array(
        F.struct(F.lit("label").alias("scope"), F.col("label"), F.lit("precision").alias("metric"),
                 ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("value")),
        F.struct(F.lit("label").alias("scope"), F.col("label"), F.lit("recall").alias("metric"),
                 ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("value")),
        F.struct(F.lit("label").alias("scope"), F.col("label"), F.lit("f1").alias("metric"),
                 ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("value")),
    )).alias("r"))
    return overall.select("r.*").unionByName(per_rows.select("r.*"))


# ------------------------------------------------- generic model helpers ---

def logistic_regression(df: DataFrame, reg: float = 0.0, elastic_net: float = 0.0,
                        family: str = "auto", label: str = "label",
                        features: str = "features") -> tuple[object, DataFrame]:
    """Binary or multinomial logistic regression: (fitted model, scored rows)."""
    model = LogisticRegression(regParam=reg, elasticNetParam=elastic_net, family=family,
                               labelCol=label, featuresCol=features).fit(df)
    return model, model.transform(df)


def tree_model(df: DataFrame, kind: str = "tree", task: str = "classification",
               depth: int = 5, trees: int = 20, iterations: int = 10, seed: int = 1,
               label: str = "label", features: str = "features"):
    """Decision tree, random forest or gradient-boosted trees for either task; the fitted model."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
    common = dict(labelCol=label, featuresCol=features, maxDepth=depth, seed=seed)
    estimators = {
        ("tree", "classification"): lambda: DecisionTreeClassifier(impurity="gini", **common),
        ("tree", "regression"): lambda: DecisionTreeRegressor(impurity="variance", **common),
        ("forest", "classification"): lambda: RandomForestClassifier(numTrees=trees, **common),
        ("forest", "regression"): lambda: RandomForestRegressor(numTrees=trees, **common),
        ("boosted", "classification"): lambda: GBTClassifier(maxIter=iterations, **common),
        ("boosted", "regression"): lambda: GBTRegressor(maxIter=iterations, **common),
    }
    return estimators[(kind, task)]().fit(df)


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "label",
                   bins: int = 1000) -> DataFrame:
    """ROC and PR areas, and the threshold with the best F1 from running sums over score bins.

    Scores are cut into ``bins`` equal-width bins per aggregate; cumulative
    true and false positives per bin threshold come from a window over the
    (at most ``bins``) bin rows.
    """
    from pyspark.sql import Window
    roc = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                        metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderPR").evaluate(scored)
    lo_hi = scored.agg(F.min(score).alias("lo"), F.max(score).alias("hi"), F.sum(label).alias("pos"))
    b = scored.withColumn("_k", F.lit(1)).join(lo_hi.withColumn("_k", F.lit(1)), "_k")
    width = F.greatest(F.col("hi") - F.col("lo"), F.lit(1e-12)) / bins
    binned = (b.withColumn("bin", F.least(F.floor((F.col(score) - F.col("lo")) / width), F.lit(bins - 1)))
               .groupBy("bin").agg(F.sum(label).alias("tp_bin"), F.count(F.lit(1)).alias("n_bin"),
                                   F.min(score).alias("threshold"), F.first("pos").alias("pos")))
    w = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    cum = (binned.withColumn("tp", F.sum("tp_bin").over(w)).withColumn("n", F.sum("n_bin").over(w))
                 .withColumn("f1", 2 * F.col("tp") / (F.col("n") + F.col("pos"))))
    best = cum.orderBy(F.desc("f1"), F.desc("threshold")).limit(1)
    return best.select(F.lit(roc).alias("auc_roc"), F.lit(pr).alias("auc_pr"),
                       F.col("threshold").alias("best_f1_threshold"), F.col("f1").alias("best_f1"))
