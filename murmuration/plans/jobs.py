"""Named jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler or notebook calls.  They read the input
tables, reuse the stored current-posts and feature tables, and return a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import accounts as acct
from murmuration.operators import campaigns
from murmuration.operators import correlations as corr
from murmuration.operators import distributions as dist
from murmuration.operators import graph, models, terms
from murmuration.operators import profiles as prof
from murmuration.operators import similarity as sim
from murmuration.operators import scorecards, spread, stability
from murmuration.plans import features as feats
from murmuration.plans.store import materialize, stored, write_version
from murmuration.sources import export
from murmuration.sources import posts as P
from murmuration.session import cut_lineage, scratch_path, shared_dir
from murmuration.sources import tables as T
from murmuration.streaming import incremental as incr
from murmuration.streaming import posts as stream


# --- stored intermediates --------------------------------------------------------


def current_posts(spark: SparkSession, base: str) -> DataFrame:
    """The stored ``latest_posts`` table of ``base``."""
    return materialize(
        spark, "latest_posts", [T.table_path(base, "tweets_raw")],
        lambda: P.latest_posts(T.tweets_raw(spark, base)),
    )


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored post feature table (published columns plus extras)."""
    inputs = [T.table_path(base, n) for n in ("tweets_raw", "accounts", "lexicon")]
    return materialize(
        spark, "post_features", inputs,
        lambda: feats.post_features(
            current_posts(spark, base), T.lexicon(spark, base), T.accounts(spark, base)
        ),
    )


def post_measures(spark: SparkSession, base: str) -> DataFrame:
    """The feature table without labels, for a job that reads few of its columns once.

    Unless the feature table is stored already, only the columns that the job selects are derived.
    """
    table = stored(spark, "post_features", _post_inputs(base))
    return table.drop("label") if table is not None else feats.post_measures(current_posts(spark, base), T.lexicon(spark, base))


# --- current posts and per-post features ---------------------------------------------


def latest_posts(spark: SparkSession, base: str) -> DataFrame:
    return current_posts(spark, base)


def fetch_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return P.fetch_quality_report(T.tweets_raw(spark, base), current_posts(spark, base))


def quarantine_posts(spark: SparkSession, base: str) -> DataFrame:
    """Unusable posts with the reason; the usable ones are stored as ``clean_posts`` beside them."""
    clean_posts(spark, base)
    return materialize(spark, "quarantined_posts", [T.table_path(base, "tweets_raw")],
                       lambda: P.split_quarantine(current_posts(spark, base))[1])


def clean_posts(spark: SparkSession, base: str) -> DataFrame:
    """The stored current posts that pass every quarantine check."""
    return materialize(spark, "clean_posts", [T.table_path(base, "tweets_raw")],
                       lambda: P.split_quarantine(current_posts(spark, base))[0])


def post_feature_table(spark: SparkSession, base: str) -> DataFrame:
    return feats.published(feature_table(spark, base))


def _per_post(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return post_measures(spark, base).select("tweet_id", *cols)


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    return _per_post(spark, base, ["cleaned_text"])


def word_entropy(spark: SparkSession, base: str) -> DataFrame:
    return _per_post(spark, base, ["entropy"])


def post_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return _per_post(spark, base, ["sentiment"])


def text_counts(spark: SparkSession, base: str) -> DataFrame:
    return _per_post(spark, base, feats.TEXT_COUNT_COLUMNS)


def content_type(spark: SparkSession, base: str) -> DataFrame:
    return _per_post(spark, base, ["content_type"])


def engagement_level(spark: SparkSession, base: str) -> DataFrame:
    return _per_post(spark, base, ["engagement_level"])


def ratio_features(spark: SparkSession, base: str) -> DataFrame:
    return _per_post(
        spark, base, ["infiltration_ratio", "log_retwc", "follower_friend_ratio", "retweet_per_follower"]
    )


def interaction_terms(spark: SparkSession, base: str) -> DataFrame:
    f = post_measures(spark, base)
    return f.select(
        "tweet_id",
        (F.col("entropy") * F.col("infiltration_ratio")).alias("entropy_x_infiltration"),
        (F.col("sentiment") * F.col("text_length")).alias("sentiment_x_length"),
        (F.col("hashtag_count").cast("long") * F.col("mention_count").cast("long")).alias("hashtags_x_mentions"),
    )


def post_time_parts(spark: SparkSession, base: str) -> DataFrame:
    return _per_post(spark, base, ["created_ts", "minute_ts", "hour", "minute", "day_of_week", "is_weekend"])


# --- profiles ------------------------------------------------------------------------


def dataset_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.dataset_counts(feature_table(spark, base))


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    return prof.hourly_profile(feature_table(spark, base))


def hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    return prof.hourly_volume(post_measures(spark, base))


def weekend_profile(spark: SparkSession, base: str) -> DataFrame:
    return prof.weekend_profile(feature_table(spark, base))


def content_profile(spark: SparkSession, base: str) -> DataFrame:
    return prof.content_profile(feature_table(spark, base))


def hashtag_profile(spark: SparkSession, base: str) -> DataFrame:
    return prof.hashtag_profile(feature_table(spark, base))


def engagement_profile(spark: SparkSession, base: str) -> DataFrame:
    return prof.engagement_profile(feature_table(spark, base))


def content_engagement_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.content_engagement_counts(feature_table(spark, base))


def content_cluster_share(spark: SparkSession, base: str) -> DataFrame:
    return prof.content_cluster_share(feature_table(spark, base))


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    return prof.cluster_sizes(feature_table(spark, base))


def cluster_means(spark: SparkSession, base: str) -> DataFrame:
    return prof.cluster_means(feature_table(spark, base))


def cluster_signature(spark: SparkSession, base: str) -> DataFrame:
    return prof.cluster_signature(prof.cluster_means(feature_table(spark, base)))


def cluster_engagement(spark: SparkSession, base: str) -> DataFrame:
    return prof.cluster_engagement(feature_table(spark, base))


def content_signature(spark: SparkSession, base: str) -> DataFrame:
    return prof.content_signature(feature_table(spark, base))


# --- distributions and timeline -----------------------------------------------------------


def describe_features(spark: SparkSession, base: str) -> DataFrame:
    return dist.describe_features(feature_table(spark, base))


def quantile_cap(spark: SparkSession, base: str) -> DataFrame:
    return dist.quantile_cap(feature_table(spark, base))


def feature_histogram(spark: SparkSession, base: str) -> DataFrame:
    return dist.feature_histogram(feature_table(spark, base))


def density_curve(spark: SparkSession, base: str) -> DataFrame:
    return dist.density_curve(feature_table(spark, base))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return dist.box_stats(feature_table(spark, base))


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return dist.approx_feature_quantiles(feature_table(spark, base))


def infiltration_entropy_points(spark: SparkSession, base: str) -> DataFrame:
    return dist.infiltration_entropy_points(feature_table(spark, base))


def posts_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return dist.posts_per_minute(post_measures(spark, base))


def activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return dist.activity_summary(dist.posts_per_minute(post_measures(spark, base)))


def timer_minutes(spark: SparkSession, base: str) -> DataFrame:
    return dist.timer_minutes(dist.schedule_grid(post_measures(spark, base)))


def schedule_grid(spark: SparkSession, base: str) -> DataFrame:
    return dist.schedule_grid(post_measures(spark, base))


# --- correlations and tests -----------------------------------------------------------


def _matrix_input(spark: SparkSession, base: str) -> DataFrame:
    return feature_table(spark, base)


def pearson_matrix(spark: SparkSession, base: str) -> DataFrame:
    return corr.pearson_matrix(_matrix_input(spark, base))


def spearman_matrix(spark: SparkSession, base: str) -> DataFrame:
    return corr.spearman_matrix(_matrix_input(spark, base))


def strong_correlations(spark: SparkSession, base: str) -> DataFrame:
    f = _matrix_input(spark, base)
    return corr.strong_correlations(corr.pearson_matrix(f), corr.spearman_matrix(f))


def subset_correlations(spark: SparkSession, base: str) -> DataFrame:
    return corr.subset_correlations(feature_table(spark, base))


def anova_tests(spark: SparkSession, base: str) -> DataFrame:
    return corr.anova_tests(feature_table(spark, base))


def chi_square_content_engagement(spark: SparkSession, base: str) -> DataFrame:
    cells = prof.content_engagement_counts(feature_table(spark, base))
    return corr.chi_square(cells, "content_type", "engagement_level", "n")


# --- vocabulary, TF-IDF and models -----------------------------------------------------


def vocabulary_table(spark: SparkSession, base: str) -> DataFrame:
    inputs = [T.table_path(base, n) for n in ("tweets_raw", "accounts", "lexicon")]
    return materialize(spark, "post_vocabulary", inputs,
                       lambda: terms.post_vocabulary(post_measures(spark, base)))


def post_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return vocabulary_table(spark, base)


def post_tfidf(spark: SparkSession, base: str) -> DataFrame:
    return terms.post_tfidf(post_measures(spark, base), vocabulary_table(spark, base))


def _labels(spark: SparkSession, base: str) -> DataFrame:
    return feature_table(spark, base).select("tweet_id", F.col("label").alias("cluster"))


def cluster_term_weights(spark: SparkSession, base: str) -> DataFrame:
    inputs = [T.table_path(base, n) for n in ("tweets_raw", "accounts", "lexicon")]
    return materialize(
        spark, "cluster_term_weights", inputs,
        lambda: terms.cluster_term_weights(post_tfidf(spark, base), vocabulary_table(spark, base),
                                           _labels(spark, base)),
    )


def top_cluster_terms(spark: SparkSession, base: str) -> DataFrame:
    return terms.top_cluster_terms(cluster_term_weights(spark, base))


def cloud_weights(spark: SparkSession, base: str) -> DataFrame:
    return terms.cloud_weights(cluster_term_weights(spark, base))


def minmax_scale_features(spark: SparkSession, base: str) -> DataFrame:
    return models.minmax_scale_features(feature_table(spark, base))


def vector_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored sparse vectors of all posts."""
    return materialize(spark, "post_vectors", _post_inputs(base),
                       lambda: models.post_vectors(feature_table(spark, base), vocabulary_table(spark, base)))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    return vector_table(spark, base).select("tweet_id", vector_to_array("features").alias("features"))


def post_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The stored two-way split of posts."""
    return materialize(spark, "post_clusters", _post_inputs(base), lambda: models.post_clusters(vector_table(spark, base)))


def weekly_cluster_stability(spark: SparkSession, base: str) -> DataFrame:
    return stability.weekly_cluster_stability(
        vector_table(spark, base), post_clusters(spark, base), feature_table(spark, base))


SPLIT_CUTOFF = "2026-03-23 00:00:00"


def new_post_scoring(spark: SparkSession, base: str, cutoff: str = SPLIT_CUTOFF) -> DataFrame:
    """Place posts from ``cutoff`` (UTC) on, and undated ones, in the two-way split of those before it.

    The split is fitted once and stored; scoring reads nothing of the history but that model.
    """
    posts = feature_table(spark, base)
    old = F.coalesce(F.col("created_ts") < F.lit(cutoff).cast("timestamp"), F.lit(False))

    def fit() -> DataFrame:
        history = posts.where(old)
        vocabulary = cut_lineage(terms.post_vocabulary(history))
        assembled = cut_lineage(models.post_vectors(history, vocabulary))
        return models.fit_split(history, vocabulary, assembled, cut_lineage(models.post_clusters(assembled)))

    name = "split_model_" + "".join(filter(str.isdigit, cutoff))
    return models.score_posts(posts.where(~old), materialize(spark, name, _post_inputs(base), fit))


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    return models.pca_projection(vector_table(spark, base))


def kmeans_model_selection(spark: SparkSession, base: str) -> DataFrame:
    return models.kmeans_model_selection(vector_table(spark, base))


# --- accounts --------------------------------------------------------------------------


def posting_regularity(spark: SparkSession, base: str) -> DataFrame:
    return acct.posting_regularity(feature_table(spark, base))


def account_table(spark: SparkSession, base: str) -> DataFrame:
    inputs = [T.table_path(base, n) for n in ("tweets_raw", "accounts", "lexicon")]

    def build():
        f = feature_table(spark, base)
        return acct.account_features(f, acct.posting_regularity(f), T.accounts(spark, base))

    return materialize(spark, "account_features", inputs, build)


def account_features(spark: SparkSession, base: str) -> DataFrame:
    return account_table(spark, base)


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return models.feature_importance(account_table(spark, base))


def bot_classifier_holdout(spark: SparkSession, base: str) -> DataFrame:
    return models.bot_classifier_holdout(account_table(spark, base))


def account_dossier(spark: SparkSession, base: str) -> DataFrame:
    """The stored table of all evidence on every account."""
    def build():
        edges = graph_table(spark, base)
        degrees = graph.node_degrees(edges)
        nodes = degrees.select("node", "follow_ratio", "centrality").join(graph.clustering_coefficient(edges, degrees), "node")
        return acct.account_dossier(account_table(spark, base), feature_table(spark, base), post_clusters(spark, base),
                                    edges.select("src", "dst"), nodes, T.accounts(spark, base))

    return materialize(spark, "account_dossier", [*_post_inputs(base), T.table_path(base, "follow_edges")], build)


def bot_review_queue(spark: SparkSession, base: str) -> DataFrame:
    """The stored queue of unreviewed accounts, the most bot-like first."""
    return materialize(spark, "bot_review_queue", [*_post_inputs(base), T.table_path(base, "follow_edges")],
                       lambda: models.bot_review_queue(account_dossier(spark, base)))


def account_reach_history(spark: SparkSession, base: str) -> DataFrame:
    return acct.reach_history(T.tweets_raw(spark, base))


def signal_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.signal_scorecard(account_dossier(spark, base))


def bot_posts(spark: SparkSession, base: str) -> DataFrame:
    return acct.bot_posts(current_posts(spark, base), T.accounts(spark, base))


# --- follow graph ----------------------------------------------------------------------------


def graph_table(spark: SparkSession, base: str) -> DataFrame:
    return materialize(spark, "follow_graph", [T.table_path(base, "follow_edges")],
                       lambda: graph.follow_graph(T.follow_edges(spark, base)))


def follow_graph(spark: SparkSession, base: str) -> DataFrame:
    return graph_table(spark, base)


def node_degrees(spark: SparkSession, base: str) -> DataFrame:
    return graph.node_degrees(graph_table(spark, base))


def clustering_coefficient(spark: SparkSession, base: str) -> DataFrame:
    return graph.clustering_coefficient(graph_table(spark, base))


def network_signature(spark: SparkSession, base: str) -> DataFrame:
    g = graph_table(spark, base)
    d = graph.node_degrees(g)
    return graph.network_signature(d, graph.clustering_coefficient(g, d), T.accounts(spark, base))


def follow_reciprocity(spark: SparkSession, base: str) -> DataFrame:
    return graph.follow_reciprocity(graph_table(spark, base), T.accounts(spark, base))


def bot_label_spread(spark: SparkSession, base: str) -> DataFrame:
    """The stored scores of unreviewed accounts by their mutual follows."""
    return materialize(spark, "bot_label_spread", [T.table_path(base, n) for n in ("follow_edges", "accounts")],
                       lambda: spread.spread_labels(graph_table(spark, base), T.accounts(spark, base)))


# --- coordination ------------------------------------------------------------------------------


def _post_inputs(base: str) -> list[str]:
    return [T.table_path(base, n) for n in ("tweets_raw", "accounts", "lexicon")]


def account_documents(spark: SparkSession, base: str) -> DataFrame:
    return terms.account_documents(post_measures(spark, base))


def account_tfidf_table(spark: SparkSession, base: str) -> DataFrame:
    return materialize(spark, "account_tfidf", _post_inputs(base),
                       lambda: terms.account_tfidf(post_measures(spark, base)))


def account_tfidf(spark: SparkSession, base: str) -> DataFrame:
    return account_tfidf_table(spark, base)


def account_cosine_pairs(spark: SparkSession, base: str) -> DataFrame:
    return sim.cosine_pairs(account_tfidf_table(spark, base))


def similarity_table(spark: SparkSession, base: str) -> DataFrame:
    return materialize(spark, "similarity_graph", _post_inputs(base),
                       lambda: sim.similarity_graph(account_tfidf_table(spark, base)))


def similarity_graph(spark: SparkSession, base: str) -> DataFrame:
    return similarity_table(spark, base)


def communities_table(spark: SparkSession, base: str) -> DataFrame:
    return materialize(spark, "account_communities", _post_inputs(base),
                       lambda: sim.greedy_communities(similarity_table(spark, base))[0])


def account_communities(spark: SparkSession, base: str) -> DataFrame:
    return communities_table(spark, base)


def similarity_blocks(spark: SparkSession, base: str) -> DataFrame:
    return sim.similarity_blocks(account_cosine_pairs(spark, base), communities_table(spark, base))


def farm_split(spark: SparkSession, base: str) -> DataFrame:
    return sim.farm_split(communities_table(spark, base))


def verdict_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.verdict_scorecard(
        current_posts(spark, base), post_clusters(spark, base), farm_split(spark, base), T.accounts(spark, base))


def narrative_terms(spark: SparkSession, base: str) -> DataFrame:
    return terms.narrative_terms(post_measures(spark, base), sim.farm_split(communities_table(spark, base)))


def post_communities(spark: SparkSession, base: str) -> DataFrame:
    return sim.post_communities(current_posts(spark, base), communities_table(spark, base))


# --- signs of campaigns ----------------------------------------------------------------------------


def hashtag_bursts(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.hashtag_bursts(feature_table(spark, base))


def repost_text_cascades(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.repost_text_cascades(current_posts(spark, base))


def campaign_groups(spark: SparkSession, base: str) -> DataFrame:
    """The stored groups of accounts that repeatedly post the same together, from the stored links between them."""
    inputs = [T.table_path(base, "tweets_raw")]
    links = materialize(spark, "campaign_links", inputs, lambda: campaigns.campaign_links(current_posts(spark, base)))
    return materialize(spark, "campaign_groups", inputs, lambda: campaigns.campaign_groups(links))


def account_lifetime_activity(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.account_lifetime_activity(feature_table(spark, base), T.accounts(spark, base))


# --- export files ----------------------------------------------------------------------------------


def parse_export_files(spark: SparkSession, base: str) -> DataFrame:
    """The stored posts of all export files."""
    return materialize(spark, "export_posts", [T.table_path(base, "export_lines")],
                       lambda: export.parse_export_files(T.export_lines(spark, base)))


def export_load_report(spark: SparkSession, base: str) -> DataFrame:
    """Checks of every export file, stored beside the parsed posts."""
    return materialize(spark, "export_load_report", [T.table_path(base, "export_lines")],
                       lambda: export.export_load_report(T.export_lines(spark, base)))


def cleaning_preview(spark: SparkSession, base: str) -> DataFrame:
    return export.cleaning_preview(export.parse_export_files(T.export_lines(spark, base)))


# --- streaming and incremental ---------------------------------------------------------------


def _raw_stream(spark: SparkSession, base: str) -> DataFrame:
    return T.read_stream(spark, base, "tweets_raw")


def _streamed_posts(spark: SparkSession, base: str) -> DataFrame:
    """Current posts after the stream has taken in every raw row there is."""
    root = scratch_path(spark, "post-stream")
    stream.start_post_stream(_raw_stream(spark, base), f"{root}/posts", f"{root}/checkpoint").awaitTermination()
    return stream.current_posts(spark, f"{root}/posts")


def post_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    return _streamed_posts(spark, base)


def posts_per_minute_stream(spark: SparkSession, base: str) -> DataFrame:
    """The table of minute counts, stored anew after the stream's arrivals."""
    return write_version(stream.minute_counts(_streamed_posts(spark, base)), f"{shared_dir(spark)}/tables/minute_counts")


def campaign_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    return stream.campaign_windows(_streamed_posts(spark, base), T.accounts(spark, base))


def campaign_windows(spark: SparkSession, base: str) -> DataFrame:
    return stream.campaign_windows(current_posts(spark, base), T.accounts(spark, base))


INCREMENT_DAYS = 7


def feature_table_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Replay the raw table as weekly arrivals into an incrementally kept feature table."""
    raw = T.tweets_raw(spark, base)
    upto, last = raw.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    root = scratch_path(spark, "features-incremental")
    if last is None:
        return feature_table(spark, base).select("tweet_id", "fetched_at")
    finished = False
    while not finished:
        upto = min(upto + timedelta(days=INCREMENT_DAYS), last)
        incr.run_increment(spark, raw, T.lexicon(spark, base), T.accounts(spark, base), root, upto)
        finished = upto == last
    return incr.stored_features(spark, root).select("tweet_id", "fetched_at")
