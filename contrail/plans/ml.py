"""Feature, statistics and model jobs over the flight, document, order and movie tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import whitespace_tokens
from contrail.operators import delay_models
from contrail.operators import features as feat
from contrail.operators import models as mdl
from contrail.operators import stats
from contrail.operators.flights import completed_flights
from contrail.operators.resampling import draw_rows
from contrail.operators.text import term_counts, vocabulary
from contrail.operators.word_index import nearest_sets, publish_word_index
from contrail.session import job_dir
from contrail.sources.tables import read_table

_COMPLETED = "cancelled = 0 AND diverted = 0 AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL"


def _ontime(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ontime")


# ---------------------------------------------------------------- features --

ENCODE_CATEGORIES_SQL = """
WITH c AS (SELECT unique_carrier, count(*) AS flights FROM ontime GROUP BY unique_carrier),
r AS (SELECT unique_carrier, CAST(row_number() OVER (ORDER BY flights DESC, unique_carrier) - 1 AS INTEGER)
             AS idx, flights, count(*) OVER () AS n FROM c)
SELECT unique_carrier, idx, CAST(flights AS BIGINT) AS flights,
       CAST(list_transform(generate_series(0, n - 2), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END)
            AS DOUBLE[]) AS one_hot
FROM r
"""


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency index and one-hot vector of every carrier; indices restore to their labels."""
    enc = feat.encode_categories(_ontime(spark, base_dir), "unique_carrier")
    checked = enc.withColumn("_ok", F.assert_true(F.col("_restored") == F.col("unique_carrier")))
    return checked.select("unique_carrier", "idx", "flights", "one_hot")


INDEX_CATEGORICAL_SLOTS_SQL = """
WITH d AS (SELECT count(DISTINCT month) AS m, count(DISTINCT day_of_week) AS w,
                  count(DISTINCT distance) AS s, count(DISTINCT dep_delay) AS dd
           FROM ontime WHERE dep_delay IS NOT NULL)
SELECT slot, n <= 12 AS categorical, CAST(n AS BIGINT) AS distinct_values FROM (
  SELECT 0 AS slot, m AS n FROM d UNION ALL SELECT 1, w FROM d
  UNION ALL SELECT 2, s FROM d UNION ALL SELECT 3, dd FROM d)
"""


def index_categorical_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find categorical slots of [month, day_of_week, distance, dep_delay]; write indexed vectors."""
    fl = _ontime(spark, base_dir).filter(F.col("dep_delay").isNotNull()).select(
        F.col("month").cast("double").alias("month"),
        F.col("day_of_week").cast("double").alias("day_of_week"), "distance", "dep_delay")
    report, indexed = feat.categorical_slots(fl, ["month", "day_of_week", "distance", "dep_delay"], 12)
    from pyspark.ml.functions import vector_to_array
    indexed.select(vector_to_array("indexed").alias("indexed")).write.parquet(
        job_dir(spark, "indexed_flight_vectors"))
    return report.select(F.col("slot").cast("int").alias("slot"), "categorical", "distinct_values")


DELAY_BUCKETS_SQL = """
WITH b(bucket, lower, upper) AS (VALUES (0, '-inf'::DOUBLE, -15.0), (1, -15.0, 0.0), (2, 0.0, 15.0),
                                        (3, 15.0, 60.0), (4, 60.0, 180.0), (5, 180.0, 'inf'::DOUBLE))
SELECT b.bucket, b.lower, b.upper, CAST(count(o.dep_delay) AS BIGINT) AS flights,
       CAST(count(CASE WHEN o.dep_delay > 15 THEN 1 END) AS BIGINT) AS above
FROM b LEFT JOIN ontime o ON o.dep_delay >= b.lower AND o.dep_delay < b.upper
GROUP BY b.bucket, b.lower, b.upper
"""


def delay_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure delays per fixed bucket, with how many exceed 15 minutes."""
    splits = [float("-inf"), -15.0, 0.0, 15.0, 60.0, 180.0, float("inf")]
    return feat.bucket_delays(_ontime(spark, base_dir), "dep_delay", splits, 15.0)


def delay_quantile_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival delays in five buckets of about equal frequency."""
    return feat.quantile_buckets(_ontime(spark, base_dir), "arr_delay", 5, 0.001)


IMPUTE_DELAYS_SQL = """
SELECT flight_date, carrier, flight_num, origin, dest,
       coalesce(dep_delay, (SELECT avg(dep_delay) FROM ontime)) AS dep_delay,
       coalesce(arr_delay, (SELECT avg(arr_delay) FROM ontime)) AS arr_delay,
       dep_delay IS NULL OR arr_delay IS NULL AS imputed
FROM ontime
"""


def impute_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing delays replaced by their column means."""
    fl = _ontime(spark, base_dir).select("flight_date", "carrier", "flight_num", "origin", "dest",
                                         "dep_delay", "arr_delay")
    return feat.impute_means(fl, ["dep_delay", "arr_delay"]).select(
        "flight_date", "carrier", "flight_num", "origin", "dest", "dep_delay", "arr_delay", "imputed")


_PROFILE = f"""
WITH c AS (SELECT origin AS airport, avg(dep_delay) AS d, avg(arr_delay) AS a FROM ontime
           WHERE {_COMPLETED} GROUP BY origin),
r AS (SELECT origin AS airport, count(*) AS n,
             avg(CASE WHEN cancelled = 1 THEN 1.0 ELSE 0.0 END) AS cr FROM ontime GROUP BY origin),
p AS (SELECT airport, d, a, CAST(n AS DOUBLE) AS n, cr FROM c JOIN r USING (airport))
"""

SCALE_FEATURES_SQL = _PROFILE + """,
s AS (SELECT stddev_samp(d) AS sd, stddev_samp(a) AS sa, stddev_samp(n) AS sn,
             min(d) AS mind, max(d) AS maxd, min(a) AS mina, max(a) AS maxa, min(n) AS minn,
             max(n) AS maxn, max(abs(d)) AS xd, max(abs(a)) AS xa, max(abs(n)) AS xn FROM p)
SELECT airport, [d, a, n] AS features,
       [CASE WHEN sd = 0 THEN 0.0 ELSE d / sd END, CASE WHEN sa = 0 THEN 0.0 ELSE a / sa END,
        CASE WHEN sn = 0 THEN 0.0 ELSE n / sn END] AS standard,
       [CASE WHEN maxd = mind THEN 0.5 ELSE (d - mind) / (maxd - mind) END,
        CASE WHEN maxa = mina THEN 0.5 ELSE (a - mina) / (maxa - mina) END,
        CASE WHEN maxn = minn THEN 0.5 ELSE (n - minn) / (maxn - minn) END] AS minmax,
       [CASE WHEN xd = 0 THEN 0.0 ELSE d / xd END, CASE WHEN xa = 0 THEN 0.0 ELSE a / xa END,
        CASE WHEN xn = 0 THEN 0.0 ELSE n / xn END] AS maxabs,
       [d / sqrt(d * d + a * a + n * n), a / sqrt(d * d + a * a + n * n),
        n / sqrt(d * d + a * a + n * n)] AS unit
FROM p, s
"""


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-airport delay features scaled four ways."""
    return feat.scale_four_ways(_ontime(spark, base_dir))


EXPAND_FEATURES_SQL = f"""
SELECT flight_date, flight_num, [dep_delay * 2.0, distance * 0.5] AS weighted,
       [dep_delay, dep_delay * dep_delay, distance, dep_delay * distance, distance * distance] AS poly,
       [(dep_delay + arr_delay + distance) / sqrt(3),
        sqrt(2.0 / 3) * (dep_delay * cos(pi() * 0.5 / 3) + arr_delay * cos(pi() * 1.5 / 3)
                         + distance * cos(pi() * 2.5 / 3)),
        sqrt(2.0 / 3) * (dep_delay * cos(pi() * 1.0 / 3) + arr_delay * cos(pi() * 3.0 / 3)
                         + distance * cos(pi() * 5.0 / 3))] AS dct
FROM ontime WHERE {_COMPLETED}
"""


def expand_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted, polynomial and cosine-transformed flight features."""
    return feat.expand(_ontime(spark, base_dir))


FORMULA_FEATURES_SQL = f"""
WITH d AS (SELECT * FROM ontime WHERE {_COMPLETED}),
c AS (SELECT carrier, row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS idx,
             count(*) OVER () AS n FROM d GROUP BY carrier)
SELECT d.arr_del15 AS label,
       list_concat(CAST(list_transform(generate_series(0, c.n - 2),
                                       lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]),
                   [d.distance]) AS features,
       d.dep_delay + d.arr_delay AS total_delay
FROM d JOIN c USING (carrier)
"""


def formula_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and features from the formula arr_del15 ~ carrier + distance, plus total delay."""
    return feat.formula_features(_ontime(spark, base_dir))


def select_features_chi2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square ranking of four categorical flight features against late arrival; keep two."""
    fl = _ontime(spark, base_dir).filter(F.col("arr_del15").isNotNull())
    features = {"month": "month", "day_of_week": "day_of_week",
                "hour": F.floor(F.col("crs_dep_time") / 100),
                "distance_group": F.floor(F.col("distance") / 250)}
    return stats.chi_square_selection(fl, features, "arr_del15", k=2)


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.standardised_profile(_ontime(spark, base_dir))


def similar_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport pairs with close standardised profiles; the hub's five nearest are written out."""
    from contrail.operators.flights import top_airports
    prof = _profiles(spark, base_dir).persist()
    pairs, model = mdl.euclidean_pairs(prof, threshold=1.0, bucket_length=2.0, tables=3, seed=1)
    hub = top_airports(_ontime(spark, base_dir), 1).select("airport")
    key = prof.join(hub, "airport").select("features").first()
    if key is not None:
        near = model.approxNearestNeighbors(prof, key["features"], 6, distCol="distance")
        (near.join(hub, "airport", "left_anti").orderBy("distance", "airport").limit(5)
             .select("airport", "distance").write.parquet(job_dir(spark, "hub_neighbours")))
    return pairs


def _plot_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The different lower-cased words of every movie's plot; movies without any are left out."""
    words = F.array_distinct(whitespace_tokens(F.lower(F.col("info.plot"))))
    movies = read_table(spark, base_dir, "movies").dropDuplicates(["year", "title"])
    return movies.select("year", "title", words.alias("set")).filter(F.size("set") > 0)


PLOT_SEARCH_SQL = r"""
WITH s AS (
  SELECT year, title, list_distinct(regexp_extract_all(lower(info.plot), '[^ 	

]+')) AS words
  FROM movies WHERE info.plot IS NOT NULL),
m AS (SELECT *, row_number() OVER (ORDER BY year, title) AS place FROM s WHERE len(words) > 0),
d AS (
  SELECT b.year, b.title, 1 - len(list_intersect(a.words, b.words))
         / len(list_distinct(list_concat(a.words, b.words))) AS distance
  FROM m a JOIN m b ON a.place = 1 AND b.place > 1)
SELECT CAST(row_number() OVER (ORDER BY distance, year, title) AS INTEGER) AS rank, year, title, distance
FROM d QUALIFY rank <= 2
"""


def plot_search(spark: SparkSession, base_dir: str, text: str | None = None, k: int = 2) -> DataFrame:
    """The k movies whose plots share the most words with a text, by default the first movie's plot."""
    sets = _plot_sets(spark, base_dir)
    if text is None:
        query = sets.orderBy("year", "title").limit(1)
        words, sets = query.select(F.explode("set").alias("word")), sets.join(query.select("year", "title"), ["year", "title"], "left_anti")
    else:
        words = spark.createDataFrame([(text,)], "text string").select(
            F.explode(whitespace_tokens(F.lower("text"))).alias("word"))
    index = publish_word_index(sets, ["year", "title"], job_dir(spark, "plot_index"))
    return nearest_sets(index, sets, words, ["year", "title"], k)


def similar_plots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie pairs whose plot word sets have Jaccard distance below 0.6."""
    return mdl.jaccard_pairs(_plot_sets(spark, base_dir), ["year", "title"], threshold=0.6, seed=1)


def airport_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projections of airport profiles on two principal components; explained shares written out."""
    out, explained = mdl.principal_components(_profiles(spark, base_dir), 2)
    spark.createDataFrame([(i + 1, v) for i, v in enumerate(explained)],
                          "component int, explained double").write.parquet(job_dir(spark, "pca_explained"))
    return out


def airport_svd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three singular values of the profile matrix; V and distributed U written out."""
    out = job_dir(spark, "airport_svd")
    return mdl.singular_values(_profiles(spark, base_dir), 3, f"{out}/v", f"{out}/u")


EMBEDDING_SUM_BY_LABEL_SQL = """
WITH e AS (SELECT label, embedding FROM embeddings WHERE embedding IS NOT NULL),
x AS (SELECT label, unnest(generate_series(1, len(embedding))) AS i, unnest(embedding) AS v FROM e),
s AS (SELECT label, i, sum(CAST(v AS DOUBLE)) AS s FROM x GROUP BY label, i),
c AS (SELECT label, CAST(count(*) AS BIGINT) AS vectors FROM e GROUP BY label)
SELECT c.label, c.vectors, list(s.s ORDER BY s.i) AS sum FROM c JOIN s ON c.label IS NOT DISTINCT FROM s.label
GROUP BY c.label, c.vectors
"""


def embedding_sum_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element-wise sum of embedding vectors per label, in double precision."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer
    e = read_table(spark, base_dir, "embeddings").filter(F.col("embedding").isNotNull())
    v = e.select("label", array_to_vector(F.col("embedding").cast("array<double>")).alias("v"))
    return (v.groupBy("label").agg(F.count(F.lit(1)).alias("vectors"),
                                   Summarizer.sum(F.col("v")).alias("s"))
             .select("label", "vectors", vector_to_array("s").alias("sum")))


def genre_multilabel_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score a director-based genre predictor with multilabel metrics.

    A movie's predicted genres are those of other movies sharing one of its
    directors (the movie itself left out); the truth is its own genres.
    Counts per (director, genre) are aggregated first, so no pairs of movies
    are formed.
    """
    movies = (read_table(spark, base_dir, "movies").dropDuplicates(["year", "title"])
              .filter(F.col("info.genres").isNotNull())
              .select("year", "title", F.array_distinct("info.genres").alias("genres"),
                      F.array_distinct(F.coalesce("info.directors", F.array().cast("array<string>")))
                      .alias("directors")))
    md = movies.select("year", "title", "genres", F.explode("directors").alias("director"))
    dg = (md.select("director", F.explode("genres").alias("genre"))
            .groupBy("director", "genre").agg(F.count(F.lit(1)).alias("n")))
    votes = (md.join(dg, "director")
               .filter(F.col("n") - F.array_contains("genres", F.col("genre")).cast("int") > 0)
               .groupBy("year", "title").agg(F.collect_set("genre").alias("prediction")))
    scored = movies.join(votes, ["year", "title"], "left").select(
        F.coalesce("prediction", F.array().cast("array<string>")).alias("prediction"),
        F.col("genres").alias("label"))
    return mdl.multilabel_metrics(scored)


# -------------------------------------------------------------- statistics --

DELAY_SUMMARY_SQL = """
SELECT 'dep_delay' AS column, CAST(count(dep_delay) AS BIGINT) AS count, avg(dep_delay) AS mean,
       var_samp(dep_delay) AS variance, min(dep_delay) AS min, max(dep_delay) AS max,
       CAST(count(CASE WHEN dep_delay <> 0 THEN 1 END) AS BIGINT) AS nonzeros FROM ontime
UNION ALL
SELECT 'arr_delay', count(arr_delay), avg(arr_delay), var_samp(arr_delay), min(arr_delay), max(arr_delay),
       count(CASE WHEN arr_delay <> 0 THEN 1 END) FROM ontime
UNION ALL
SELECT 'distance', count(distance), avg(distance), var_samp(distance), min(distance), max(distance),
       count(CASE WHEN distance <> 0 THEN 1 END) FROM ontime
"""


def delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, variance, range and non-zeros of delays and distance."""
    return stats.summarize(_ontime(spark, base_dir), ["dep_delay", "arr_delay", "distance"])


def delay_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson and Spearman correlations among delays, distance and scheduled time."""
    done = completed_flights(_ontime(spark, base_dir))
    return stats.correlations(done, ["dep_delay", "arr_delay", "distance", "crs_elapsed_time"])


def delay_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of independence of carrier and late arrival."""
    fl = _ontime(spark, base_dir).filter(F.col("arr_del15").isNotNull())
    return stats.chi_square_independence(fl, "unique_carrier", "arr_del15")


def dep_delay_ks_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of standardised departure delays against N(0, 1)."""
    return stats.ks_standard_normal(_ontime(spark, base_dir), "dep_delay", 0.0, 1.0)


DELAY_DENSITY_SQL = """
SELECT p.point, avg(exp(-((p.point - o.dep_delay) / 3.0) * ((p.point - o.dep_delay) / 3.0) / 2))
                / (3.0 * sqrt(2 * pi())) AS density
FROM (VALUES (-10.0), (0.0), (10.0), (60.0)) p(point) JOIN ontime o ON o.dep_delay IS NOT NULL
GROUP BY p.point
"""


def delay_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of departure delay at -10, 0, 10 and 60 minutes."""
    return stats.kernel_density(_ontime(spark, base_dir), "dep_delay", [-10, 0, 10, 60], 3.0)


def sample_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """A random tenth of the flights, without replacement."""
    fl = _ontime(spark, base_dir).select("flight_date", "carrier", "flight_num", "origin", "dest",
                                         "dep_delay", "arr_delay")
    return fl.sample(withReplacement=False, fraction=0.1, seed=1)


def resample_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth as many flights as there are, each drawn from all of them; a flight may be drawn again."""
    return draw_rows(_ontime(spark, base_dir).select(
        "flight_date", "carrier", "flight_num", "origin", "dest", "dep_delay", "arr_delay"))


def stratified_flight_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half of the busiest carrier's flights and a tenth of every other carrier's."""
    fl = _ontime(spark, base_dir).select("unique_carrier", "flight_date", "flight_num", "origin",
                                         "dest", "arr_delay")
    return stats.stratified_sample(fl, "unique_carrier", 0.5, 0.1, seed=1)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight once, in the 'train' (0.8) or 'test' (0.2) part."""
    fl = _ontime(spark, base_dir).select("flight_date", "carrier", "flight_num", "origin", "dest",
                                         "arr_delay")
    return stats.split_parts(fl, [0.8, 0.2], ["train", "test"], seed=1).select(
        "part", "flight_date", "carrier", "flight_num", "origin", "dest", "arr_delay")


# ------------------------------------------------------------------ models --

def delay_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic late-arrival model; saved, reloaded and scored on 2008 flights."""
    out = job_dir(spark, "delay_classifier")
    return mdl.logistic_delay_classifier(_ontime(spark, base_dir), f"{out}/model", f"{out}/scores")


def delay_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net arrival-delay regression with held-out metrics; coefficients written out."""
    return mdl.linear_delay_regression(_ontime(spark, base_dir),
                                       job_dir(spark, "delay_regression_coefficients"))


def delay_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest late-arrival classifier."""
    return mdl.forest_delay_classifier(_ontime(spark, base_dir))


def delay_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted arrival-delay regression."""
    return mdl.boosted_delay_regression(_ontime(spark, base_dir))


def delay_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single depth-five decision tree for late arrival."""
    return mdl.tree_delay_classifier(_ontime(spark, base_dir))


def delay_linear_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear support vector classifier for late arrival."""
    return mdl.svm_delay_classifier(_ontime(spark, base_dir))


def delay_perceptron(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small feed-forward network for late arrival."""
    return mdl.perceptron_delay_classifier(_ontime(spark, base_dir))


def delay_glm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian GLM of arrival delay with standard errors; deviance and AIC written out."""
    return mdl.gaussian_glm(_ontime(spark, base_dir), job_dir(spark, "delay_glm_fit"))


def delay_isotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monotone fit of arrival delay on departure delay."""
    return mdl.isotonic_delay_fit(_ontime(spark, base_dir))


def cancellation_reason_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-vs-rest and naive Bayes models of the cancellation reason."""
    return mdl.cancellation_reason_models(_ontime(spark, base_dir))


def delay_cause_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the main cause of late arrivals is recognised, per cause."""
    return delay_models.cause_classifier(_ontime(spark, base_dir))


def compare_delay_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tree, a forest and boosted trees on the same held-out flights, for minutes and for late arrival."""
    return delay_models.compare_trees(_ontime(spark, base_dir))


def tune_delay_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settings of the arrival-delay model by their error on one hold-out part; the chosen one's final error written out."""
    return delay_models.tune_linear(_ontime(spark, base_dir), job_dir(spark, "tuned_delay_regression"))


def delay_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accelerated failure time model of flight duration with diverted flights censored."""
    return mdl.survival_fit(_ontime(spark, base_dir), (0.3, 0.6), job_dir(spark, "survival_quantiles"))


def airport_delay_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means clusters of airport delay profiles; centres and cost written out."""
    return mdl.kmeans_clusters(_profiles(spark, base_dir), 4, 1, job_dir(spark, "airport_centres"))


def airport_bisecting_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to four top-down clusters of airport profiles."""
    return mdl.bisecting_clusters(_profiles(spark, base_dir), 4, 1)


def airport_delay_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-component Gaussian mixture of airport profiles; parameters written out."""
    return mdl.gaussian_mixture(_profiles(spark, base_dir), 3, 1, job_dir(spark, "airport_mixture"))


def route_graph_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three power-iteration clusters of the weighted route graph."""
    return mdl.power_iteration_clusters(_ontime(spark, base_dir), 3, 20)


def document_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten LDA topics over the corpus vocabulary; mixtures, likelihood and perplexity written out."""
    docs = read_table(spark, base_dir, "documents")
    vocab_df = vocabulary(term_counts(docs), 1000, 2)
    vocab = [r["term"] for r in vocab_df.orderBy("term_index").collect()]
    out = job_dir(spark, "document_topics")
    result, ll, lp = mdl.topics(docs, vocab, 10, 10, 1, f"{out}/mixtures")
    spark.createDataFrame([(ll, lp)], "log_likelihood double, log_perplexity double").write.parquet(
        f"{out}/fit")
    return result


def text_quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality classifier trained on labelled documents, scoring the unlabelled ones."""
    return mdl.text_classifier(read_table(spark, base_dir, "documents"),
                               read_table(spark, base_dir, "labels"), job_dir(spark, "text_model"))


def tune_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated grid search of the text classifier; the chosen model refitted and saved."""
    return mdl.tune_text_classifier(read_table(spark, base_dir, "documents"),
                                    read_table(spark, base_dir, "labels"),
                                    job_dir(spark, "tuned_text_model"))


def word_synonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five nearest words of every word seen at least five times; document vectors written out."""
    docs = mdl.token_column(read_table(spark, base_dir, "documents"))
    out = job_dir(spark, "word_synonyms")
    mdl.word_vectors(docs).write.parquet(f"{out}/words")
    vectors = spark.read.parquet(f"{out}/words")
    mdl.mean_vectors(docs, vectors).write.parquet(f"{out}/documents")
    return mdl.word_neighbours(vectors, 5)


def _part_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity of each part that a customer ordered; pairs without customer, part or quantity are left out."""
    li = read_table(spark, base_dir, "lineitem")
    orders = read_table(spark, base_dir, "orders")
    return (li.join(orders, li["l_orderkey"] == orders["o_orderkey"])
              .groupBy(F.col("o_custkey").alias("c_custkey"), "l_partkey")
              .agg(F.sum("l_quantity").alias("rating"))
              .filter(F.col("c_custkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("rating").isNotNull()))


def part_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unrated parts per customer by matrix factorisation of summed order quantities."""
    recs, rmse = mdl.recommend(_part_ratings(spark, base_dir), "c_custkey", "l_partkey", "rating", k=10)
    spark.createDataFrame([(float(rmse),)], "rmse double").write.parquet(job_dir(spark, "als_rmse"))
    return recs


def best_customers_by_part(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers most likely to want each part among those who have not bought it."""
    return mdl.best_users(_part_ratings(spark, base_dir), "c_custkey", "l_partkey", "rating", k=10)


def frequent_brand_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand sets in at least 2% of orders; rules with confidence 0.8 written out."""
    li = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, base_dir, "part").select("p_partkey", "p_brand")
    baskets = (li.join(part, li["l_partkey"] == part["p_partkey"], "left")
                 .groupBy("l_orderkey").agg(F.array_distinct(F.collect_set("p_brand")).alias("items")))
    return mdl.frequent_sets(baskets, 0.02, 0.8, job_dir(spark, "brand_rules"))
