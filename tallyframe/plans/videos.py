"""Crawled video jobs. Each public job takes ``(spark, data_dir)``.

Most jobs start from the newest snapshot of each video; it is chosen with a
map-side-combinable ``max_by`` aggregate. Related-video links are exploded
from those snapshots; a link list holds at most a few dozen ids, so the
link table grows linearly with the videos.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.dedup import latest_by_time
from tallyframe.operators.graph import bfs_hops, connected_components, pagerank
from tallyframe.operators.ranking import check_k, top_k_ascending, top_k_per_group
from tallyframe.sinks import add_rows
from tallyframe.sources import tables

VIDEO_COLUMNS = ["video_id", "uploader", "age_days", "category", "length_sec", "views", "rating",
                 "ratings_count", "comments", "crawled_at", "related"]


def latest_snapshots(videos: DataFrame) -> DataFrame:
    """One row per video_id: its newest crawl, all columns as stored."""
    return latest_by_time(videos.select(*VIDEO_COLUMNS), ["video_id"], "crawled_at", VIDEO_COLUMNS)


def latest_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the newest crawled snapshot of every video."""
    return latest_snapshots(tables.videos(spark, data_dir))


def top_categories(videos: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest mean rating over every crawl row, lowest first.

    Recrawls and repeated rows count again and a rating of 0 counts; rows
    with a null category or rating are left out.
    """
    check_k(k)
    means = (videos.where(F.col("category").isNotNull()).groupBy("category")
             .agg(F.avg("rating").alias("avg_rating")))
    return top_k_ascending(means, "category", "avg_rating", k)


def top_rated_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k video categories with the highest mean video rating."""
    return top_categories(tables.videos(spark, data_dir), k)


def _rated(c: str = "rating") -> F.Column:
    return F.when((F.col("ratings_count") > 0) & F.col("rating").isNotNull(), F.col(c))


def category_summary(latest: DataFrame) -> DataFrame:
    """Per category: videos, total views, mean rating of rated videos, mean length."""
    return latest.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("views").alias("total_views"),
        F.avg(_rated()).alias("avg_rating"),
        F.avg(F.col("length_sec").cast("double")).alias("avg_length_sec"),
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: videos, total views, mean rating and mean length, from the newest snapshots."""
    return category_summary(latest_snapshots(tables.videos(spark, data_dir)))


def most_viewed_per_category(latest: DataFrame, k: int = 5) -> DataFrame:
    """The k most viewed videos per category (ties to the smaller video_id)."""
    ranked = top_k_per_group(latest.where(F.col("category").isNotNull()), ["category"],
                             [F.col("views").desc(), F.col("video_id").asc()], k)
    return ranked.select("category", F.col("rank").cast("int"), "video_id", "uploader", "views")


def top_videos_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most viewed videos in each category."""
    return most_viewed_per_category(latest_snapshots(tables.videos(spark, data_dir)), k)


def uploader_summary(latest: DataFrame) -> DataFrame:
    """Per uploader: videos, total views, mean rating of rated videos, distinct categories."""
    return latest.where(F.col("uploader").isNotNull()).groupBy("uploader").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("views").alias("total_views"),
        F.avg(_rated()).alias("avg_rating"),
        F.countDistinct("category").alias("n_categories"),
    )


def uploader_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploader: videos, total views, mean rating and categories used."""
    return uploader_summary(latest_snapshots(tables.videos(spark, data_dir)))


def view_growth(videos: DataFrame) -> DataFrame:
    """Views per day between the first and last crawl of videos crawled at two or more times."""
    per_video = videos.groupBy("video_id").agg(
        F.countDistinct("crawled_at").alias("_crawls"),
        F.min("crawled_at").alias("first_crawled_at"), F.max("crawled_at").alias("last_crawled_at"),
        F.min_by("views", "crawled_at").alias("first_views"), F.max_by("views", "crawled_at").alias("last_views"),
    )
    days = (F.unix_micros("last_crawled_at") - F.unix_micros("first_crawled_at")) / 86_400_000_000.0
    return per_video.where(F.col("_crawls") >= 2).select(
        "video_id", "first_crawled_at", "last_crawled_at", "first_views", "last_views",
        ((F.col("last_views") - F.col("first_views")) / days).alias("views_per_day"))


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """View growth of videos crawled more than once."""
    return view_growth(tables.videos(spark, data_dir))


def length_bucket(seconds: F.Column) -> F.Column:
    """Fixed length buckets: 0-59, 60-299, 300-1199 and 1200+ seconds."""
    return (F.when(seconds < 60, F.lit("0-59")).when(seconds < 300, F.lit("60-299"))
            .when(seconds < 1200, F.lit("300-1199")).when(seconds.isNotNull(), F.lit("1200+")))


def length_histogram(latest: DataFrame) -> DataFrame:
    """Videos per (category, length bucket); a null category is its own group."""
    return (latest.groupBy("category", length_bucket(F.col("length_sec")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_videos")))


def video_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of video lengths per category in fixed buckets."""
    return length_histogram(latest_snapshots(tables.videos(spark, data_dir)))


def related_links(latest: DataFrame) -> DataFrame:
    """Distinct (src, dst) related links of the latest snapshots, self-links removed."""
    return (latest.select(F.col("video_id").alias("src"), F.explode(F.array_distinct("related")).alias("dst"))
            .where(F.col("dst") != F.col("src")))


def video_ids(videos: DataFrame) -> DataFrame:
    """Distinct video ids of the table, as ``id``."""
    return videos.select(F.col("video_id").alias("id")).distinct()


def graph_edges(videos: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Edges between videos of the table: links whose target is a known video."""
    latest = latest if latest is not None else latest_snapshots(videos)
    return related_links(latest).join(video_ids(videos).withColumnRenamed("id", "dst"), "dst").select("src", "dst")


def dangling_links(videos: DataFrame) -> DataFrame:
    """Related ids that are no video of the table, with the number of videos listing them."""
    links = latest_snapshots(videos).select(F.col("video_id").alias("src"),
                                            F.explode(F.array_distinct("related")).alias("target_id"))
    return (links.join(video_ids(videos).withColumnRenamed("id", "target_id"), "target_id", "left_anti")
            .groupBy("target_id").agg(F.countDistinct("src").alias("n_sources")))


def dangling_related_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-video links that point at videos missing from the table."""
    return dangling_links(tables.videos(spark, data_dir))


def in_degree(videos: DataFrame) -> DataFrame:
    """Per video of the table: how many other videos list it as related."""
    counts = graph_edges(videos).groupBy(F.col("dst").alias("video_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (video_ids(videos).withColumnRenamed("id", "video_id").join(counts, "video_id", "left")
            .select("video_id", F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def related_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other videos list each video as related."""
    return in_degree(tables.videos(spark, data_dir))


def rating_views_correlation(latest: DataFrame) -> DataFrame:
    """Per category: Pearson correlation of rating with log10(views + 1) over rated videos."""
    rated = latest.where(F.col("category").isNotNull() & (F.col("ratings_count") > 0) & F.col("rating").isNotNull())
    x = F.log10(F.col("views") + 1)
    y = F.col("rating")
    stats = rated.groupBy("category").agg(F.count(F.lit(1)).alias("n_videos"), F.corr(x, y).alias("r"),
                                          F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    return stats.select("category", "n_videos",
                        F.when((F.col("n_videos") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r"))
                        .alias("pearson"))


def category_rating_views_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how strongly a video's rating goes with the logarithm of its views."""
    return rating_views_correlation(latest_snapshots(tables.videos(spark, data_dir)))


def category_affinity(videos: DataFrame) -> DataFrame:
    """Links per (source category, target category) and their share of the source's links."""
    latest = latest_snapshots(videos)
    cats = latest.select(F.col("video_id").alias("id"), "category").where(F.col("category").isNotNull())
    links = (graph_edges(videos, latest)
             .join(cats.select(F.col("id").alias("src"), F.col("category").alias("source_category")), "src")
             .join(cats.select(F.col("id").alias("dst"), F.col("category").alias("target_category")), "dst"))
    counts = links.groupBy("source_category", "target_category").agg(F.count(F.lit(1)).alias("n_links"))
    total = F.sum("n_links").over(Window.partitionBy("source_category"))
    return counts.withColumn("share", F.col("n_links") / total)


def related_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often related links stay within a category or cross into another."""
    return category_affinity(tables.videos(spark, data_dir))


def engagement(latest: DataFrame) -> DataFrame:
    """Per category of the newest snapshots: videos, views, comments and ratings per
    thousand views (null when the category has no views), and mean age in days."""
    views = F.sum("views")
    return (latest.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_videos"), views.alias("total_views"),
                 F.when(views > 0, 1000.0 * F.sum(F.col("comments").cast("bigint")) / views).alias("comments_per_k_views"),
                 F.when(views > 0, 1000.0 * F.sum(F.col("ratings_count").cast("bigint")) / views).alias("ratings_per_k_views"),
                 F.avg(F.col("age_days").cast("double")).alias("avg_age_days")))


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much viewers comment and rate per thousand views, by category."""
    return engagement(latest_snapshots(tables.videos(spark, data_dir)))


def related_video_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of videos over the related-video link graph (damping 0.85)."""
    videos = tables.videos(spark, data_dir)
    ranks = pagerank(spark, video_ids(videos), graph_edges(videos))
    return ranks.select(F.col("id").alias("video_id"), "rank")


def related_video_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of the related-video graph, ignoring link direction."""
    videos = tables.videos(spark, data_dir)
    comps = connected_components(spark, video_ids(videos), graph_edges(videos))
    return comps.select(F.col("id").alias("video_id"), "component")


def related_hops_from_top_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related-link clicks from the most viewed video (by newest snapshot) to every reachable video."""
    videos = tables.videos(spark, data_dir)
    latest = latest_snapshots(videos)
    seed = latest.orderBy(F.col("views").desc(), F.col("video_id").asc()).limit(1).select(F.col("video_id").alias("id"))
    hops = bfs_hops(spark, graph_edges(videos, latest), seed)
    return hops.select(F.col("id").alias("video_id"), F.col("hops").cast("int"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states a job's result over the tables registered as views under
# their own names; the tests compare the Spark job with it.

_LATEST = """SELECT * FROM videos QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY crawled_at DESC) = 1"""
_LINKS = f"""SELECT DISTINCT l.video_id AS src, t.dst FROM ({_LATEST}) l, unnest(l.related) AS t(dst)
 WHERE t.dst <> l.video_id"""
_EDGES = f"SELECT * FROM ({_LINKS}) WHERE dst IN (SELECT video_id FROM videos)"

LATEST_VIDEO_SNAPSHOT_SQL = _LATEST

TOP_RATED_CATEGORIES_SQL = """
SELECT category, avg(rating) AS avg_rating FROM videos WHERE category IS NOT NULL
GROUP BY category HAVING avg(rating) IS NOT NULL ORDER BY avg_rating DESC, category LIMIT 10"""

CATEGORY_STATS_SQL = f"""
SELECT category, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS total_views,
  avg(rating) FILTER (WHERE ratings_count > 0 AND rating IS NOT NULL) AS avg_rating,
  avg(length_sec) AS avg_length_sec
FROM ({_LATEST}) WHERE category IS NOT NULL GROUP BY category"""

TOP_VIDEOS_PER_CATEGORY_SQL = f"""
SELECT category, rank, video_id, uploader, views FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY views DESC, video_id) AS INTEGER) AS rank,
    video_id, uploader, views FROM ({_LATEST}) WHERE category IS NOT NULL)
WHERE rank <= 5"""

UPLOADER_STATS_SQL = f"""
SELECT uploader, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS total_views,
  avg(rating) FILTER (WHERE ratings_count > 0 AND rating IS NOT NULL) AS avg_rating,
  count(DISTINCT category) AS n_categories
FROM ({_LATEST}) WHERE uploader IS NOT NULL GROUP BY uploader"""

VIDEO_VIEW_GROWTH_SQL = """
SELECT video_id, min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
  arg_min(views, crawled_at) AS first_views, arg_max(views, crawled_at) AS last_views,
  (arg_max(views, crawled_at) - arg_min(views, crawled_at))
    / ((epoch(max(crawled_at)) - epoch(min(crawled_at))) / 86400.0) AS views_per_day
FROM videos GROUP BY video_id HAVING count(DISTINCT crawled_at) >= 2"""

VIDEO_LENGTH_HISTOGRAM_SQL = f"""
SELECT category, CASE WHEN length_sec < 60 THEN '0-59' WHEN length_sec < 300 THEN '60-299'
    WHEN length_sec < 1200 THEN '300-1199' ELSE '1200+' END AS bucket, count(*) AS n_videos
FROM ({_LATEST}) GROUP BY 1, 2"""

DANGLING_RELATED_LINKS_SQL = f"""
SELECT t.dst AS target_id, count(DISTINCT l.video_id) AS n_sources
FROM ({_LATEST}) l, unnest(l.related) AS t(dst)
WHERE t.dst NOT IN (SELECT video_id FROM videos) GROUP BY 1"""

RELATED_IN_DEGREE_SQL = f"""
SELECT v.video_id, coalesce(e.c, 0) AS in_degree
FROM (SELECT DISTINCT video_id FROM videos) v
LEFT JOIN (SELECT dst, count(*) AS c FROM ({_EDGES}) GROUP BY dst) e ON e.dst = v.video_id"""

CATEGORY_RATING_VIEWS_CORRELATION_SQL = f"""
SELECT category, count(*) AS n_videos,
  CASE WHEN count(*) >= 2 AND var_pop(log10(views + 1)) > 0 AND var_pop(rating) > 0
  THEN corr(log10(views + 1), rating) END AS pearson
FROM ({_LATEST}) WHERE category IS NOT NULL AND ratings_count > 0 AND rating IS NOT NULL GROUP BY category"""

RELATED_CATEGORY_AFFINITY_SQL = f"""
WITH c AS (SELECT video_id, category FROM ({_LATEST}) WHERE category IS NOT NULL),
n AS (SELECT s.category AS source_category, t.category AS target_category, count(*) AS n_links
      FROM ({_EDGES}) e JOIN c s ON s.video_id = e.src JOIN c t ON t.video_id = e.dst GROUP BY 1, 2)
SELECT source_category, target_category, n_links, n_links / sum(n_links) OVER (PARTITION BY source_category) AS share
FROM n"""


def merge_latest_snapshots(spark: SparkSession, table_path: str, videos: DataFrame) -> DataFrame:
    """Merge crawls into the table keyed by video_id, whose state is each
    video's latest crawl; merging the same input again changes nothing."""
    return add_rows(spark, table_path, latest_snapshots(videos), latest_snapshots)

CATEGORY_ENGAGEMENT_SQL = f"""
SELECT category, count(*) AS n_videos, CAST(sum(views) AS BIGINT) AS total_views,
  CASE WHEN sum(views) > 0 THEN 1000.0 * sum(comments) / sum(views) END AS comments_per_k_views,
  CASE WHEN sum(views) > 0 THEN 1000.0 * sum(ratings_count) / sum(views) END AS ratings_per_k_views,
  avg(age_days) AS avg_age_days
FROM ({_LATEST}) WHERE category IS NOT NULL GROUP BY category"""


def growth_leaders(videos: DataFrame, k: int = 10) -> DataFrame:
    """The k uploaders whose videos gained most views from their first to their last crawl.

    A video's growth goes to the uploader of its last crawl; ties go to the smaller name.
    """
    check_k(k)
    per_video = videos.groupBy("video_id").agg(
        F.min("crawled_at").alias("first_at"), F.max("crawled_at").alias("last_at"),
        F.min_by("views", "crawled_at").alias("first_views"),
        F.max_by(F.struct("views", "uploader"), "crawled_at").alias("last"))
    per_uploader = (
        per_video.where("first_at < last_at and last.uploader is not null")
        .groupBy(F.col("last.uploader").alias("uploader"))
        .agg(F.count(F.lit(1)).alias("n_videos"), F.sum(F.col("last.views") - F.col("first_views")).alias("view_growth")))
    order = [F.desc("view_growth"), F.asc("uploader")]
    best = per_uploader.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "uploader", "n_videos", "view_growth")


def uploader_growth_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k uploaders whose total views grew most between crawls."""
    return growth_leaders(tables.videos(spark, data_dir), k)


UPLOADER_GROWTH_LEADERS_SQL = f"""
WITH c AS (SELECT DISTINCT video_id, crawled_at, views FROM videos),
g AS (SELECT video_id, views - lag(views) OVER (PARTITION BY video_id ORDER BY crawled_at) AS gain FROM c),
v AS (SELECT video_id, sum(gain) AS gain FROM g GROUP BY video_id HAVING count(gain) > 0)
SELECT CAST(row_number() OVER (ORDER BY sum(gain) DESC, uploader) AS INTEGER) AS rank, uploader, count(*) AS n_videos,
  CAST(sum(gain) AS BIGINT) AS view_growth
FROM v JOIN ({_LATEST}) l USING (video_id) WHERE uploader IS NOT NULL GROUP BY uploader ORDER BY rank LIMIT 10"""
