"""Feature scaling, assembled post vectors and MLlib models.

Post vectors are sparse: the four behaviour features, min-max scaled with a one-row
aggregate of bounds, and the TF-IDF weights of the few vocabulary terms that the post
has.  Clustering, PCA and forests are MLlib estimators; only model-sized results
(centres, axes, importances) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from murmuration.functions.stats import global_places
from murmuration.functions.text import lowered
from murmuration.operators.terms import default_stop_words, post_weights, vocabulary_rows

SCALED_FEATURES = ["entropy", "sentiment", "infiltration_ratio", "log_retwc"]
KMEANS_SEED = 42
KMEANS_MAX_ITER = 300
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_FEATURES = ["mean_entropy", "iat_std", "first_followers"]


def minmax_scale(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Nulls to 0, then (x - min) / (max - min) over all rows; a constant column gives 0."""
    filled = df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    bounds = filled.agg(*[F.min(c).alias(f"_lo_{c}") for c in cols], *[F.max(c).alias(f"_hi_{c}") for c in cols])
    joined = filled.join(F.broadcast(bounds), how="inner", on=F.lit(True))
    return joined.select(*keep, *[
        F.when(F.col(f"_hi_{c}") == F.col(f"_lo_{c}"), F.lit(0.0)).otherwise(
            (F.col(c) - F.col(f"_lo_{c}")) / (F.col(f"_hi_{c}") - F.col(f"_lo_{c}"))
        ).alias(c)
        for c in cols
    ])


def minmax_scale_features(features: DataFrame) -> DataFrame:
    return minmax_scale(features, SCALED_FEATURES, ["tweet_id"])


def post_vectors(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(tweet_id, features): a sparse vector of four scaled features and the weight of each vocabulary term."""
    return _vectors(minmax_scale(features, SCALED_FEATURES, ["tweet_id", "cleaned_text"]), vocabulary_rows(vocabulary))


def assemble_features(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``post_vectors`` with every value written out in an array."""
    return post_vectors(features, vocabulary).select("tweet_id", vector_to_array("features").alias("features"))


def _vectors(scaled: DataFrame, vocab: list) -> DataFrame:
    """(tweet_id, features) of posts whose behaviour features are scaled already."""
    stops, first = set(default_stop_words()), len(SCALED_FEATURES)
    words = pa.array([None if r["term"] in stops else r["term"] for r in vocab], pa.string())
    idf = np.array([r["idf"] for r in vocab], float)
    schema = StructType([StructField("tweet_id", LongType()), StructField("features", VectorUDT())])

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            rows, places, weights = post_weights(batch.column("text"), words, idf)
            rows = np.concatenate([np.repeat(np.arange(n), first), rows])
            places = np.concatenate([np.tile(np.arange(first), n), places + first])
            values = np.concatenate([np.stack([batch.column(c).to_numpy() for c in SCALED_FEATURES], axis=1).ravel(), weights])
            order = np.lexsort((places, rows))
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32))
            vectors = pa.StructArray.from_arrays([
                pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, first + len(vocab), np.int32)),
                pa.ListArray.from_arrays(ends, pa.array(places[order].astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(values[order]))], names=["type", "size", "indices", "values"])
            yield pa.record_batch([batch.column("tweet_id"), vectors], names=schema.names)

    return scaled.select("tweet_id", *SCALED_FEATURES, lowered("cleaned_text").alias("text")).mapInArrow(laid_out, schema)


def as_vectors(assembled: DataFrame) -> DataFrame:
    """``assembled`` with its features as vectors, whether they come as arrays or as vectors."""
    if isinstance(assembled.schema["features"].dataType, ArrayType):
        return assembled.withColumn("features", array_to_vector("features"))
    return assembled


def entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and value of every stored number of one Arrow batch of vectors."""
    values, places = vectors.field("values"), vectors.field("indices")
    rows = pc.list_parent_indices(values).to_numpy()
    if places.null_count:  # dense vectors have no list of places
        return rows, np.arange(len(rows)) % max(len(rows) // max(len(vectors), 1), 1), values.flatten().to_numpy()
    return rows, places.flatten().to_numpy(), values.flatten().to_numpy()


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors of one Arrow batch as rows of a matrix."""
    rows, places, values = entries(vectors)
    out = np.zeros((len(vectors), size))
    out[rows, places] = values
    return out


def sq_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centre."""
    return np.stack([((vectors - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def _distances(posts: DataFrame, centres: list[list[float]]) -> DataFrame:
    """(tweet_id, away): the distances of every post to the centres."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = np.sqrt(sq_distances(matrix(batch.column("features"), len(centres[0])), np.array(centres)))
                yield pa.record_batch([batch.column("tweet_id"), pa.array(list(away), pa.list_(pa.float64()))], names=["tweet_id", "away"])

    return posts.select("tweet_id", "features").mapInArrow(measured, "tweet_id long, away array<double>")


def post_clusters(assembled: DataFrame, k: int = 2, seed: int = KMEANS_SEED,
                  max_iter: int = KMEANS_MAX_ITER) -> DataFrame:
    """Euclidean k-means run to a stable point (or ``max_iter`` rounds).

    Clusters are renumbered by falling size, then smallest tweet_id, so with
    k = 2 cluster 1 is the minority.  Equal vectors form one cluster.
    """
    data = as_vectors(assembled)
    ends = None if data.isEmpty() else data.agg(
        Summarizer.min(F.col("features")).alias("least"), Summarizer.max(F.col("features")).alias("most")).first()
    if ends is None or (ends["least"].toArray() == ends["most"].toArray()).all():
        return assembled.select("tweet_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(data.select("features"))
    away = _distances(data, [list(map(float, c)) for c in model.clusterCenters()])
    placed = away.select("tweet_id", F.array_min("away").alias("distance"), F.array_position("away", F.array_min("away")).alias("raw"))
    sizes = placed.groupBy("raw").agg(F.count(F.lit(1)).alias("n"), F.min("tweet_id").alias("m")).collect()
    order = F.array(*(F.lit(r["raw"]) for r in sorted(sizes, key=lambda r: (-r["n"], r["m"]))))
    return placed.select("tweet_id", (F.array_position(order, F.col("raw")) - 1).cast("int").alias("cluster"), "distance")


def fit_split(history: DataFrame, vocabulary: DataFrame, assembled: DataFrame, clusters: DataFrame) -> DataFrame:
    """The two-way split of ``history`` as one row, which ``score_posts`` needs to place other posts.

    It holds the vocabulary with its idf, each behaviour feature's bounds and the centres of
    the clusters in order; ``assembled`` and ``clusters`` are the history's vectors and split.
    """
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SCALED_FEATURES}
    bounds = history.agg(F.array(*map(F.min, filled.values())).alias("low"), F.array(*map(F.max, filled.values())).alias("high"))
    words = vocabulary.agg(F.sort_array(F.collect_list(F.struct("term_index", "term", "idf"))).alias("vocabulary"))
    centres = as_vectors(assembled).select("tweet_id", F.col("features").alias("v")).join(clusters.select("tweet_id", "cluster"), "tweet_id").groupBy(
        "cluster").agg(vector_to_array(Summarizer.mean(F.col("v"))).alias("centre"))
    return bounds.crossJoin(words).crossJoin(centres.agg(F.sort_array(F.collect_list(F.struct("cluster", "centre"))).alias("centres")))


def score_posts(features: DataFrame, model: DataFrame) -> DataFrame:
    """(tweet_id, distance_0, distance_1, cluster) of posts by a model of ``fit_split``; no rows if it saw no posts.

    Values outside the history's bounds leave [0, 1], and terms it didn't know are ignored.
    """
    fitted = model.first()
    if not fitted["centres"]:
        return features.sparkSession.createDataFrame([], "tweet_id bigint, distance_0 double, distance_1 double, cluster int")
    scaled = features.select("tweet_id", "cleaned_text", *(
        (F.lit(0.0) if low == high else (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - low) / (high - low)).alias(c)
        for c, low, high in zip(SCALED_FEATURES, fitted["low"], fitted["high"])))
    away = _distances(_vectors(scaled, fitted["vocabulary"]), [c["centre"] for c in fitted["centres"]])
    placed = away.select("tweet_id", F.get("away", F.lit(0)).alias("distance_0"), F.get("away", F.lit(1)).alias("distance_1"))
    return placed.withColumn("cluster", F.when(F.col("distance_1") < F.col("distance_0"), 1).otherwise(0))


def pca_projection(assembled: DataFrame) -> DataFrame:
    """Scores on the first two principal axes of the centred post vectors.

    Each axis's sign makes its largest absolute component positive.
    """
    data = as_vectors(assembled)
    first = data.select("features").first()
    if first is None or not len(first["features"]):
        return assembled.sparkSession.createDataFrame([], "tweet_id bigint, pc1 double, pc2 double")
    mean = data.agg(Summarizer.mean(F.col("features")).alias("mean")).first()["mean"].toArray()
    axes = PCA(k=min(2, len(mean)), inputCol="features", outputCol="p").fit(data.select("features")).pc.toArray().T
    axes = np.array([axis * (-1.0 if axis[np.abs(axis).argmax()] < 0 else 1.0) for axis in axes])
    axes = np.vstack([axes, np.zeros((2 - len(axes), len(mean)))])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = (matrix(batch.column("features"), len(mean)) - mean) @ axes.T
                yield pa.record_batch([batch.column("tweet_id"), pa.array(scores[:, 0]), pa.array(scores[:, 1])], names=["tweet_id", "pc1", "pc2"])

    return data.select("tweet_id", "features").mapInArrow(projected, "tweet_id long, pc1 double, pc2 double")


def kmeans_model_selection(assembled: DataFrame, ks=range(2, 11), seed: int = KMEANS_SEED,
                           max_iter: int = KMEANS_MAX_ITER) -> DataFrame:
    """Within-cluster cost and silhouette of k-means for each k."""
    data = as_vectors(assembled).select(F.col("features").alias("v")).persist()
    rows = []
    try:
        for k in ks:
            model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="v", predictionCol="c").fit(data)
            pred = model.transform(data)
            sil = ClusteringEvaluator(featuresCol="v", predictionCol="c").evaluate(pred)
            rows.append((int(k), float(model.summary.trainingCost), None if math.isnan(sil) else float(sil)))
    finally:
        data.unpersist()
    return assembled.sparkSession.createDataFrame(rows, "k int, cost double, silhouette double")


def _forest_input(accounts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = FOREST_FEATURES + (extra or [])
    ok = F.col("is_bot").isNotNull()
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    data = accounts.where(ok).select("user_id", *[F.col(c).cast("double").alias(c) for c in cols],
                                      F.col("is_bot").cast("double").alias("y"))
    return VectorAssembler(inputCols=cols, outputCol="x").transform(data)


def _forest(seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=FOREST_TREES, featureSubsetStrategy="onethird", maxDepth=30, seed=seed,
        featuresCol="x", labelCol="y", impurity="gini",
    )


def feature_importance(accounts: DataFrame, seed: int = FOREST_SEED, extra: list[str] | None = None) -> DataFrame:
    """Mean-decrease-in-impurity importances of a 100-tree forest (sum to 1), ranked."""
    cols = FOREST_FEATURES + (extra or [])
    data = _forest_input(accounts, extra)
    spark = accounts.sparkSession
    if data.select("y").distinct().count() < 1:
        return spark.createDataFrame([], "feature string, importance double, rank int")
    model = _forest(seed).fit(data)
    imp = [float(x) for x in model.featureImportances.toArray()]
    ranked = sorted(range(len(cols)), key=lambda i: (-imp[i], i))
    rows = [(cols[i], imp[i], r + 1) for r, i in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def _bot_probability() -> Column:
    """The forest's probability of class 1; one that has only seen class 0 has no such entry."""
    return F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))


def bot_review_queue(dossier: DataFrame, seed: int = FOREST_SEED) -> DataFrame:
    """(user_id, bot_score, queue_rank): unreviewed accounts, the most bot-like first.

    A forest learns ``is_bot`` from the reviewed accounts' other columns, nulls as 0.
    Without both bots and humans among them, scores are null and ids decide the order.
    """
    columns = [c for c in dossier.columns if c not in ("user_id", "is_bot")]
    filled = dossier.select("user_id", F.col("is_bot").cast("double").alias("y"), *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns))
    data = VectorAssembler(inputCols=columns, outputCol="x").transform(filled)
    reviewed, open_ = data.where("y is not null"), data.where("y is null")
    if reviewed.select("y").distinct().count() == 2:
        scored = _forest(seed).fit(reviewed).transform(open_).select("user_id", _bot_probability().alias("bot_score"))
    else:
        scored = open_.select("user_id", F.lit(None).cast("double").alias("bot_score"))
    placed = global_places(scored, F.struct(-F.coalesce("bot_score", F.lit(0.0)), "user_id"), "place")
    return placed.select("user_id", "bot_score", (F.col("place") + 1).cast("long").alias("queue_rank"))


def bot_classifier_holdout(accounts: DataFrame, seed: int = FOREST_SEED, folds: int = 5) -> DataFrame:
    """Train on accounts with user_id mod 5 != 0, report AUC and accuracy on the rest."""
    data = _forest_input(accounts)
    test_mask = F.pmod(F.col("user_id"), F.lit(folds)) == 0
    train, test = data.where(~test_mask), data.where(test_mask)
    spark = accounts.sparkSession
    n_train, n_test = train.count(), test.count()
    auc = acc = None
    if n_train > 0 and n_test > 0 and train.select("y").distinct().count() > 0:
        pred = _forest(seed).fit(train).transform(test).withColumn("score", _bot_probability())
        if test.select("y").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y",
                                                metricName="areaUnderROC").evaluate(pred)
        acc = pred.agg(F.avg(((F.col("score") > 0.5).cast("double") == F.col("y")).cast("double"))).head()[0]
    return spark.createDataFrame([(n_train, n_test, auc, acc)],
                                 "n_train bigint, n_test bigint, auc double, accuracy double")
