"""Feature engineering on flight tables with ``pyspark.ml`` transformers.

Estimators fit distributed statistics (category counts, column moments,
quantile sketches) and the fitted transformers run inside the JVM on every
partition. Vectors are converted to ``array<double>`` at the edges so results
stay plain columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    DCT, Binarizer, Bucketizer, ElementwiseProduct, Imputer, IndexToString, MaxAbsScaler,
    MinMaxScaler, Normalizer, OneHotEncoder, PolynomialExpansion, QuantileDiscretizer, RFormula,
    SQLTransformer, StandardScaler, StringIndexer, VectorAssembler, VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.flights import completed_flights


def encode_categories(df: DataFrame, col: str) -> DataFrame:
    """Frequency-ordered index (ties by label) and drop-last one-hot of each category.

    Indexing fits a distributed count per category; the per-category output
    has one row per distinct label. Restoring the index through
    ``IndexToString`` must give the label back, which is checked in the plan.
    """
    indexer = StringIndexer(inputCol=col, outputCol="_idx", stringOrderType="frequencyDesc",
                            handleInvalid="error").fit(df)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("flights"))
    indexed = indexer.transform(counts)
    encoder = OneHotEncoder(inputCols=["_idx"], outputCols=["_oh"], dropLast=True,
                            handleInvalid="error").fit(indexed)
    restored = IndexToString(inputCol="_idx", outputCol="_restored", labels=indexer.labels)
    out = restored.transform(encoder.transform(indexed))
    return out.select(col, F.col("_idx").cast("int").alias("idx"), "flights",
                      vector_to_array("_oh").alias("one_hot"), "_restored")


def categorical_slots(df: DataFrame, cols: Sequence[str], max_categories: int = 12
                      ) -> tuple[DataFrame, DataFrame]:
    """Detect low-cardinality vector slots and index them.

    Returns (slot report: slot, categorical, distinct_values; indexed vectors).
    A slot is categorical when it has at most ``max_categories`` distinct
    values; its values are replaced by their position in sorted order.
    """
    assembled = VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)
    model = VectorIndexer(inputCol="features", outputCol="indexed",
                          maxCategories=max_categories).fit(assembled)
    distinct = df.agg(*[F.countDistinct(c).alias(f"_{i}") for i, c in enumerate(cols)])
    cat = model.categoryMaps
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.lit(i in cat).alias("categorical"),
                 F.col(f"_{i}").alias("distinct_values")) for i in range(len(cols))]))
    report = distinct.select(stack.alias("s")).select("s.*")
    return report, model.transform(assembled)


def bucket_delays(df: DataFrame, col: str, splits: Sequence[float], threshold: float) -> DataFrame:
    """Rows per fixed bucket (left-closed) and how many are strictly above ``threshold``.

    Empty buckets are kept with zero counts.
    """
    b = Bucketizer(splits=list(splits), inputCol=col, outputCol="_b")
    flag = Binarizer(threshold=threshold, inputCol=col, outputCol="_above")
    counted = (flag.transform(b.transform(df.filter(F.col(col).isNotNull())))
               .groupBy(F.col("_b").cast("int").alias("bucket"))
               .agg(F.count(F.lit(1)).alias("flights"), F.sum("_above").cast("long").alias("above")))
    spark = df.sparkSession
    bounds = spark.createDataFrame(
        [(i, float(splits[i]), float(splits[i + 1])) for i in range(len(splits) - 1)],
        "bucket int, lower double, upper double")
    return (bounds.join(counted, "bucket", "left")
            .select("bucket", "lower", "upper",
                    F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
                    F.coalesce("above", F.lit(0)).cast("long").alias("above")))


def quantile_buckets(df: DataFrame, col: str, buckets: int = 5,
                     relative_error: float = 0.001) -> DataFrame:
    """Buckets of about equal frequency from approximate quantiles (Greenwald-Khanna sketches)."""
    vals = df.filter(F.col(col).isNotNull())
    model = QuantileDiscretizer(numBuckets=buckets, inputCol=col, outputCol="_b",
                                relativeError=relative_error).fit(vals)
    splits = model.getSplits()
    counted = model.transform(vals).groupBy(F.col("_b").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("flights"))
    bounds = df.sparkSession.createDataFrame(
        [(i, float(splits[i]), float(splits[i + 1])) for i in range(len(splits) - 1)],
        "bucket int, lower double, upper double")
    return (bounds.join(counted, "bucket", "left")
            .select("bucket", "lower", "upper",
                    F.coalesce("flights", F.lit(0)).cast("long").alias("flights")))


def impute_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls by the column mean; ``imputed`` tells whether any column was filled."""
    outs = [f"_{c}_filled" for c in cols]
    model = Imputer(inputCols=list(cols), outputCols=outs, strategy="mean").fit(df)
    filled = model.transform(df.withColumn(
        "imputed", F.greatest(*[F.col(c).isNull() for c in cols])))
    for c, o in zip(cols, outs):
        filled = filled.withColumn(c, F.col(o)).drop(o)
    return filled


def airport_profile(fl: DataFrame) -> DataFrame:
    """Per origin: [mean dep delay, mean arr delay] of completed flights and all-row statistics.

    Columns: airport, mean_dep, mean_arr, rows, cancel_rate. Airports without
    completed flights are left out.
    """
    done = (completed_flights(fl).groupBy(F.col("origin").alias("airport"))
            .agg(F.avg("dep_delay").alias("mean_dep"), F.avg("arr_delay").alias("mean_arr")))
    every = (fl.groupBy(F.col("origin").alias("airport"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.avg((F.col("cancelled").cast("double") == 1).cast("double")).alias("cancel_rate")))
    return done.join(every, "airport")


def standardised_profile(fl: DataFrame) -> DataFrame:
    """airport, features: [mean dep, mean arr, cancel rate, ln rows], each standardised over airports.

    Standardising is centring and dividing by the sample standard deviation
    (``StandardScaler`` with mean and std); a constant feature becomes 0.
    """
    prof = airport_profile(fl).withColumn("log_rows", F.ln(F.col("rows")))
    raw = VectorAssembler(inputCols=["mean_dep", "mean_arr", "cancel_rate", "log_rows"],
                          outputCol="_raw").transform(prof)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True,
                            withStd=True).fit(raw).transform(raw)
    return scaled.select("airport", "features")


def scale_four_ways(fl: DataFrame) -> DataFrame:
    """Per-airport [mean dep, mean arr, rows] scaled: standard (no centring), min-max, max-abs, unit."""
    prof = airport_profile(fl)
    v = VectorAssembler(inputCols=["mean_dep", "mean_arr", "rows"], outputCol="v").transform(prof)
    stages = [StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True),
              MinMaxScaler(inputCol="v", outputCol="mm"),
              MaxAbsScaler(inputCol="v", outputCol="ma"),
              Normalizer(inputCol="v", outputCol="u", p=2.0)]
    out = Pipeline(stages=stages).fit(v).transform(v)
    return out.select("airport", vector_to_array("v").alias("features"),
                      vector_to_array("s").alias("standard"), vector_to_array("mm").alias("minmax"),
                      vector_to_array("ma").alias("maxabs"), vector_to_array("u").alias("unit"))


def expand(fl: DataFrame) -> DataFrame:
    """Element-wise weighting, degree-2 polynomial expansion and orthonormal DCT-II of flight features."""
    done = completed_flights(fl)
    v = VectorAssembler(inputCols=["dep_delay", "distance"], outputCol="v2")
    v3 = VectorAssembler(inputCols=["dep_delay", "arr_delay", "distance"], outputCol="v3")
    stages = [v, v3,
              ElementwiseProduct(scalingVec=Vectors.dense([2.0, 0.5]), inputCol="v2", outputCol="w"),
              PolynomialExpansion(degree=2, inputCol="v2", outputCol="p"),
              DCT(inverse=False, inputCol="v3", outputCol="d")]
    out = Pipeline(stages=stages).fit(done).transform(done)
    return out.select("flight_date", "flight_num", vector_to_array("w").alias("weighted"),
                      vector_to_array("p").alias("poly"), vector_to_array("d").alias("dct"))


def formula_features(fl: DataFrame) -> DataFrame:
    """Label and features from 'arr_del15 ~ carrier + distance' plus a derived total delay."""
    done = completed_flights(fl)
    stages = [RFormula(formula="arr_del15 ~ carrier + distance", featuresCol="f", labelCol="label",
                       stringIndexerOrderType="frequencyDesc"),
              SQLTransformer(statement="SELECT *, dep_delay + arr_delay AS total_delay FROM __THIS__")]
    out = Pipeline(stages=stages).fit(done).transform(done)
    return out.select("label", vector_to_array("f").alias("features"), "total_delay")


def hashed_tf_idf(docs: DataFrame, tokens: str = "tokens", features: int = 1 << 18,
                  min_doc_freq: int = 0) -> DataFrame:
    """Hashed term frequencies weighted by inverse document frequency (``HashingTF`` + ``IDF``)."""
    from pyspark.ml.feature import IDF, HashingTF
    tf = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=features).transform(docs)
    return IDF(inputCol="_tf", outputCol="tfidf", minDocFreq=min_doc_freq).fit(tf).transform(tf).drop("_tf")


def slice_features(df: DataFrame, col: str, indices: Sequence[int], out: str = "sliced") -> DataFrame:
    """Keep the given slots of a vector column (``VectorSlicer``)."""
    from pyspark.ml.feature import VectorSlicer
    return VectorSlicer(inputCol=col, outputCol=out, indices=list(indices)).transform(df)
