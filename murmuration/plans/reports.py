"""Whole analysis jobs that write their result tables.

Each report builds the tables of one analysis, writes every table to its own
folder under an output directory and returns a small DataFrame read back from what
was written.  A finished table replaces that of an earlier run for all who read it
with ``read_newest``; a run that stops halfway leaves the earlier one readable.  The
default output directory is ``reports/<job>`` in the shared checkpoint folder;
callers that publish elsewhere pass ``out``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from murmuration.operators import accounts as acct
from murmuration.operators import correlations as corr
from murmuration.operators import graph, models, terms
from murmuration.operators import profiles as prof
from murmuration.operators import similarity as sim
from murmuration.plans import jobs
from murmuration.plans.store import read_newest
from murmuration.plans.store import write_version as write_table
from murmuration.session import cut_lineage, shared_dir
from murmuration.sources import tables as T


# Decimal places kept when result tables are exported: correlations and profiles.
CORRELATION_PLACES = 3
PROFILE_PLACES = 2


def default_out(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark)}/reports/{job}"


def round_floats(df: DataFrame, places: int) -> DataFrame:
    """Round every floating-point column half to even."""
    return df.select(*[
        F.bround(F.col(f.name), places).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ])


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table to ``out/<name>``; one row per table with its stored row count."""
    rows = []
    for name, df in tables.items():
        rows.append((name, write_table(df, f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def relationship_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Features, correlations, time/content/engagement profiles and tests, as tables."""
    out = out or default_out(spark, "relationship")
    f = jobs.feature_table(spark, base)
    pearson, spearman = corr.pearson_matrix(f), corr.spearman_matrix(f)
    tables = {
        "post_features": jobs.post_feature_table(spark, base),
        "pearson_matrix": pearson,
        "spearman_matrix": spearman,
        "strong_correlations": corr.strong_correlations(pearson, spearman),
        "subset_correlations": corr.subset_correlations(f),
        "hourly_profile": prof.hourly_profile(f),
        "weekend_profile": prof.weekend_profile(f),
        "content_profile": prof.content_profile(f),
        "engagement_profile": prof.engagement_profile(f),
        "content_engagement_counts": prof.content_engagement_counts(f),
        "anova_tests": corr.anova_tests(f),
        "chi_square_content_engagement": corr.chi_square(
            prof.content_engagement_counts(f), "content_type", "engagement_level", "n"),
    }
    return _write_all(spark, tables, out)


def post_clustering_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Features, TF-IDF, two-way k-means clustering and cluster profiles, as tables."""
    out = out or default_out(spark, "post_clustering")
    f = jobs.feature_table(spark, base)
    vocabulary = jobs.vocabulary_table(spark, base)
    clusters = write_table(models.post_clusters(jobs.vector_table(spark, base)), f"{out}/post_clusters")
    labelled = f.drop("label").join(clusters.select("tweet_id", F.col("cluster").alias("label")), "tweet_id", "left")
    tfidf = terms.post_tfidf(f, vocabulary)
    weights = terms.cluster_term_weights(tfidf, vocabulary, clusters.select("tweet_id", "cluster"))
    tables = {
        "post_vocabulary": vocabulary,
        "cluster_sizes": prof.cluster_sizes(labelled),
        "cluster_means": prof.cluster_means(labelled),
        "cluster_signature": prof.cluster_signature(prof.cluster_means(labelled)),
        "cluster_engagement": prof.cluster_engagement(labelled),
        "content_cluster_share": prof.content_cluster_share(labelled),
        "top_cluster_terms": terms.top_cluster_terms(weights),
        "cloud_weights": terms.cloud_weights(weights),
    }
    summary = _write_all(spark, tables, out)
    first = spark.createDataFrame([("post_clusters", clusters.count())], "table_name string, n_rows bigint")
    return first.unionByName(summary)


def fitted_cluster_profiles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Where the posts of the fitted minority cluster gather, by hour, weekend, content type and engagement level.

    Returns the counts of all four groupings; the full profile of each is written as a table.
    """
    out = out or default_out(spark, "fitted_clusters")
    labelled = jobs.feature_table(spark, base).join(jobs.post_clusters(spark, base).select("tweet_id", "cluster"), "tweet_id")
    profiles = {"hourly_profile": prof.hourly_profile, "weekend_profile": prof.weekend_profile,
                "content_profile": prof.content_profile, "engagement_profile": prof.engagement_profile}
    for name, profile in profiles.items():
        write_table(profile(labelled, "cluster").withColumnRenamed("flagged_share", "minority_share"), f"{out}/{name}")
    return prof.minority_counts(labelled)


def account_forensics_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-account features and forest importances written as tables; returns the account rows."""
    out = out or default_out(spark, "account_forensics")
    f = jobs.feature_table(spark, base)
    features = write_table(acct.account_features(f, acct.posting_regularity(f), T.accounts(spark, base)),
                           f"{out}/account_features")
    write_table(models.feature_importance(features), f"{out}/feature_importance")
    return features


def network_forensics_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean edges, node metrics and the label signature written as tables; returns node metrics."""
    out = out or default_out(spark, "network_forensics")
    accounts = T.accounts(spark, base)
    g = write_table(graph.follow_graph(T.follow_edges(spark, base)), f"{out}/follow_graph")
    degrees = graph.node_degrees(g)
    metrics = write_table(degrees.join(graph.clustering_coefficient(g, degrees), "node"), f"{out}/node_metrics")
    clustering = metrics.select("node", "clustering")
    write_table(graph.network_signature(metrics.drop("clustering"), clustering, accounts), f"{out}/network_signature")
    labels = accounts.select(F.col("user_id").alias("node"), "is_bot")
    return metrics.join(labels, "node", "left").select(
        "node", "in_degree", "out_degree", "follow_ratio", "centrality", "clustering", "is_bot")


def coordination_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Account documents, similarity graph, communities and farm split written as tables.

    Returns one row per account with a similarity edge: its degree in the
    similarity graph, its community and its role.  The ``community_run`` table
    records the merge rounds and the modularity reached.
    """
    out = out or default_out(spark, "coordination")
    f = jobs.feature_table(spark, base)
    write_table(terms.account_documents(f), f"{out}/account_documents")
    weights = jobs.account_tfidf_table(spark, base)
    edges = write_table(sim.similarity_graph(weights), f"{out}/similarity_graph")
    communities, info = sim.greedy_communities(edges)
    communities = write_table(communities, f"{out}/account_communities")
    write_table(spark.createDataFrame([(info["rounds"], info["modularity"])],
                                      "rounds int, modularity double"), f"{out}/community_run")
    roles = write_table(sim.farm_split(communities), f"{out}/farm_split")
    write_table(terms.narrative_terms(f, roles), f"{out}/narrative_terms")
    degree = edges.select(F.explode(F.array("src", "dst")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("degree"))
    return degree.join(communities.select("user_id", "community"), "user_id").join(roles, "user_id").select(
        "user_id", "degree", "community", "role")


# The result tables of one analysis run that report_export stores, with the
# decimal places their floating-point columns keep.
EXPORTED = {
    "content_profile": PROFILE_PLACES,
    "engagement_profile": PROFILE_PLACES,
    "hourly_profile": PROFILE_PLACES,
    "weekend_profile": PROFILE_PLACES,
    "pearson_matrix": CORRELATION_PLACES,
    "spearman_matrix": CORRELATION_PLACES,
    "strong_correlations": CORRELATION_PLACES,
    "cluster_sizes": PROFILE_PLACES,
    "posts_per_minute": None,
    "top_cluster_terms": None,
}


def report_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store each result table in its own folder and confirm the rows by reading them back."""
    out = out or default_out(spark, "export")
    rows = []
    for name, places in EXPORTED.items():
        df = getattr(jobs, name)(spark, base)
        if places is not None:
            df = round_floats(df, places)
        df = cut_lineage(df)
        written = df.count()
        write_table(df, f"{out}/{name}")
        rows.append((name, written, read_newest(spark, f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint")
