"""Models of late arrival that share one feature table, and one scoring of the test flights.

The flights are read and turned into vectors once; every fit and every metric
works on that persisted table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.models import NUMERIC, delay_examples, feature_stages, kept, spread

#: Causes of a late arrival; of equal minutes the first counts.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
LATE_MINUTES = 15


def tree_models() -> dict[str, dict[str, Estimator]]:
    """The compared models of late arrival and of delay minutes, by name."""
    tree, boosted = {"maxDepth": 5, "seed": 1}, {"maxIter": 10, "seed": 1}
    forest = tree | {"numTrees": 10, "featureSubsetStrategy": "all"}
    return {"late": {"tree": DecisionTreeClassifier(**tree), "forest": RandomForestClassifier(**forest), "boosted": GBTClassifier(**boosted)},
            "minutes": {"tree": DecisionTreeRegressor(**tree), "forest": RandomForestRegressor(**forest), "boosted": GBTRegressor(**boosted)}}


def main_cause() -> Column:
    """The place in CAUSES of the cause with the most minutes, or null if none has any."""
    minutes = F.array(*[F.coalesce(F.col(f"{c}_delay").cast("double"), F.lit(0.0)) for c in CAUSES])
    return F.when(F.array_max(minutes) > 0, F.array_position(minutes, F.array_max(minutes)) - 1).cast("double")


def class_metrics(pairs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per class of a table of (label, prediction) indices: actual, predicted, correct, precision, recall, f1.

    The rows are reduced to the cells of the confusion matrix first. 0 / 0 is 0.
    """
    cells = pairs.groupBy("label", "prediction").agg(F.count("*").alias("n"))
    n, zero, same = F.col("n"), F.lit(0).cast("long"), F.col("label") == F.col("prediction")
    sides = F.array(
        F.struct(F.col("label").alias("i"), n.alias("actual"), zero.alias("predicted"), F.when(same, n).otherwise(zero).alias("correct")),
        F.struct(F.col("prediction").alias("i"), zero.alias("actual"), n.alias("predicted"), zero.alias("correct")))
    sums = cells.select(F.explode(sides).alias("s")).groupBy("s.i").agg(
        *[F.sum(f"s.{c}").alias(c) for c in ("actual", "predicted", "correct")])
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    correct, predicted, actual = F.col("correct"), F.col("predicted"), F.col("actual")
    return sums.select(F.get(F.array(*map(F.lit, names)), F.col("i").cast("int")).alias("cause"), actual, predicted, correct,
                       share(correct, predicted).alias("precision"), share(correct, actual).alias("recall"),
                       share(2 * correct, predicted + actual).alias("f1"))


def cause_classifier(fl: DataFrame) -> DataFrame:
    """How well a multinomial logistic model tells the main cause of late arrivals of 2008, per cause."""
    late = delay_examples(fl, main_cause().alias("label")).filter("arr_del15 = 1 and label is not null")
    model = LogisticRegression(family="multinomial", regParam=0.01, standardization=False)
    features = Pipeline(stages=feature_stages())
    with kept(late) as rows:
        train = rows.filter("_train")
        prepared = features.fit(train)
        fitted = model.fit(prepared.transform(train).select("label", "features"))
        return class_metrics(fitted.transform(prepared.transform(rows.filter("not _train"))).select("label", "prediction"), CAUSES)


def compare_trees(fl: DataFrame) -> DataFrame:
    """Single tree, forest and boosted trees on the same test flights, for delay minutes and for late arrival.

    The models of minutes learn what a flight gains or loses on the way: trees
    predict constants and cannot follow rare extreme departures.
    """
    late, minutes = (F.col("arr_delay") >= LATE_MINUTES).cast("double"), F.col("arr_delay") - F.col("dep_delay")
    rows = VectorAssembler(inputCols=NUMERIC, outputCol="features", handleInvalid="keep").transform(
        delay_examples(fl)).select("features", "_train", "arr_delay", "dep_delay", late.alias("late"), minutes.alias("minutes"))
    with kept(spread(rows)) as rows:
        scored, found, trees = rows.filter("not _train"), [], tree_models()
        for task, models in trees.items():
            for name, estimator in models.items():
                column = f"{task}_{name}"
                columns = {"labelCol": task, "predictionCol": column}
                if task == "late":
                    columns |= {"rawPredictionCol": f"{column}_raw", "probabilityCol": f"{column}_p"}
                scored = estimator.copy({estimator.getParam(p): c for p, c in columns.items()}).fit(rows.filter("_train")).transform(scored)
        with kept(scored.drop("features")) as scored:
            errors = {n: F.col("arr_delay") - F.col("dep_delay") - F.col(f"minutes_{n}") for n in trees["minutes"]}
            sums = scored.agg(
                F.count("*").alias("n"), F.var_pop("arr_delay").alias("variance"),
                *[F.avg(e * e).alias(f"mse_{n}") for n, e in errors.items()],
                *[F.avg((F.col(f"late_{n}") == F.col("late")).cast("double")).alias(f"accuracy_{n}") for n in trees["late"]]).first()
            for n in trees["minutes"]:
                mse = sums[f"mse_{n}"]
                found.append(("minutes", n, sums["n"], mse and mse ** 0.5, 1 - mse / sums["variance"] if sums["variance"] else None, None, None))
            for n in trees["late"]:
                auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol=f"late_{n}_p", numBins=0).evaluate(scored)
                found.append(("late", n, sums["n"], None, None, auc, sums[f"accuracy_{n}"]))
    best = {min((r for r in found if r[0] == task), key=lambda r: (r[3] if task == "minutes" else -r[5], r[1]))[:2] for task in trees}
    return fl.sparkSession.createDataFrame(
        [(*r, r[:2] in best) for r in found],
        "task string, model string, test_rows long, rmse double, r2 double, auc_roc double, accuracy double, best boolean")


def tune_linear(fl: DataFrame, report_path: str | None = None, seed: int = 1) -> DataFrame:
    """Twelve settings of the linear delay model, tried on one and the same hold-out part.

    A tenth of the flights is set aside; of the rest 80% train and 20% validate.
    All settings are scored in one pass. The chosen one is fitted again on all
    but the tenth, and its error there is written to ``report_path``.
    """
    flights = delay_examples(fl).select("arr_delay", *NUMERIC, F.rand(seed).alias("_draw"))
    rows = VectorAssembler(inputCols=NUMERIC, outputCol="features", handleInvalid="keep").transform(flights)
    settings = [(reg, intercept, mix) for reg in (0.1, 0.01) for mix in (0.0, 0.5, 1.0) for intercept in (False, True)]

    def fit(part: DataFrame, reg: float, intercept: bool, mix: float) -> Column:
        """The squared error of the fitted model as a column."""
        model = LinearRegression(labelCol="arr_delay", regParam=reg, fitIntercept=intercept, elasticNetParam=mix,
                                 solver="normal").fit(part)
        terms = (F.col(c).cast("double") * float(w) for c, w in zip(NUMERIC, model.coefficients))
        return F.pow(F.col("arr_delay") - reduce(Column.__add__, terms, F.lit(float(model.intercept))), 2)

    with kept(rows) as rows:
        train, validate, final = (rows.filter(c) for c in ("_draw < 0.72", "_draw >= 0.72 and _draw < 0.9", "_draw >= 0.9"))
        errors = validate.agg(*[F.sqrt(F.avg(fit(train, *s))) for s in settings]).first()
        # settings are in the order of preference at equal errors
        chosen = min(range(len(settings)), key=lambda i: (errors[i], i))
        if report_path:
            final.agg(F.count("*").alias("rows"), F.sqrt(F.avg(fit(rows.filter("_draw < 0.9"), *settings[chosen]))).alias("rmse")
                      ).write.parquet(report_path)
    return fl.sparkSession.createDataFrame(
        [(reg, intercept, mix, error, i == chosen) for i, ((reg, intercept, mix), error) in enumerate(zip(settings, errors))],
        "reg double, intercept boolean, mix double, rmse double, chosen boolean")
