"""Named queries over a folder of input tables.

Each function takes a session and the folder holding ``listings.parquet``,
``user_reviews.parquet`` and ``export_lines.parquet`` and returns a lazy DataFrame; nothing is
collected. Jobs that must write (sinks, quarantine tables, streams) write under the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import session
from marketlens.functions import parsing
from marketlens.functions.time import utc_instant
from marketlens.operators import app_updates
from marketlens.operators import catalog as cat
from marketlens.operators import catalog_reports as reports
from marketlens.operators import listing_history as hist
from marketlens.operators import ordered, review_facts, review_search
from marketlens.operators import review_reports as rrep
from marketlens.operators import change_points, graph, learning, lookalikes, neighbors, quality, similarity, sketches
from marketlens.plans import history, incremental, ingest, publish
from marketlens.sources import exports, sinks
from marketlens.operators import relational as rel
from marketlens.operators import sentiment as sen
from marketlens.sources import tables


# ---------------------------------------------------------------- shared inputs

def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listings(spark, data_dir)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.user_reviews(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.clean_catalog(_listings(spark, data_dir))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return sen.valid_review_polarity(_reviews(spark, data_dir))


# ---------------------------------------------------------------- filters and projections

def best_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows rated 4.0 or higher (NaN passes), all columns, duplicates kept."""
    return rel.filter_at_least(_listings(spark, data_dir), "rating", 4.0)


def filter_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows with at least one million store reviews."""
    return rel.filter_at_least(_listings(spark, data_dir), "reviews", 1_000_000)


def valid_review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(app, numeric polarity) of every review whose polarity is a real number."""
    return _valid(spark, data_dir)


def fill_numeric_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with null/NaN rating and null reviews replaced by 0."""
    return rel.fill_numeric_zero(_listings(spark, data_dir))


def filter_known_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows whose size ends in ``k`` or ``M``."""
    return _listings(spark, data_dir).where(parsing.has_known_size_unit("size"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Megabyte-sized rows stacked with kilobyte-sized rows, sizes converted."""
    return rel.union_all_sizes(_listings(spark, data_dir))


# ---------------------------------------------------------------- scalar parsers, per distinct text

def _distinct_text(spark, data_dir, table, column) -> DataFrame:
    return tables.read_table(spark, data_dir, table).select(column).distinct()


def convert_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct price text with its euro amount."""
    return _distinct_text(spark, data_dir, "listings", "price").withColumn(
        "price_eur", parsing.convert_price("price"))


def normalize_size_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct size text with its size in megabytes."""
    return _distinct_text(spark, data_dir, "listings", "size").withColumn(
        "size_mb", parsing.size_in_mb("size"))


def parse_long_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct update-date text with its parsed date."""
    return _distinct_text(spark, data_dir, "listings", "last_updated").withColumn(
        "last_updated_date", parsing.parse_long_date("last_updated"))


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct polarity text with its double value and a NaN flag."""
    df = _distinct_text(spark, data_dir, "user_reviews", "sentiment_polarity").withColumn(
        "value", parsing.parse_numeric("sentiment_polarity"))
    return df.withColumn("is_nan", F.coalesce(F.isnan("value"), F.lit(False)))


def parse_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct install-bucket text with its lower bound."""
    return _distinct_text(spark, data_dir, "listings", "installs").withColumn(
        "min_installs", parsing.parse_installs("installs"))


# ---------------------------------------------------------------- aggregations and the catalog

def avg_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw rating per raw category, missing means set to 0."""
    return rel.avg_by_group(_listings(spark, data_dir), ["category"], "rating",
                            "average_rating")


def avg_polarity_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid polarity per app."""
    return sen.avg_polarity_by_app(_valid(spark, data_dir))


def collect_sets_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of categories and genres per raw app name."""
    return rel.collect_sets_by_group(_listings(spark, data_dir), ["app"],
                                     ["category", "genres"]).withColumnRenamed(
        "category", "categories")


def merge_categories_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows merged over category and genres."""
    listings = cat.with_parsed_dates(_listings(spark, data_dir).drop("scraped_at"))
    return cat.merge_categories_genres(listings).select(
        *cat.MERGE_KEYS, "categories", "genres")


def collapse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged listing rows collapsed over review count and update date."""
    listings = cat.with_parsed_dates(_listings(spark, data_dir).drop("scraped_at"))
    merged = cat.fill_missing_counts(cat.merge_categories_genres(listings))
    return cat.collapse_snapshots(merged)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One collapsed listing row per app, euro prices, size still text."""
    collapsed = collapse_snapshots(spark, data_dir).withColumn(
        "price", parsing.convert_price("price"))
    return cat.dedupe_by_key(collapsed)


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog, one row per app."""
    return _catalog(spark, data_dir)


def catalog_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog with each app's mean review polarity (0 when none)."""
    means = sen.avg_polarity_by_app(_valid(spark, data_dir))
    return sen.catalog_with_sentiment(_catalog(spark, data_dir), means)


def catalog_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog app paired with each of its valid reviews."""
    return sen.catalog_with_reviews(_catalog(spark, data_dir), _valid(spark, data_dir))


def genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genres array: review-weighted row count, mean rating and mean polarity."""
    return sen.genre_metrics(_catalog(spark, data_dir), _valid(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five genre-metrics rows by count descending, then genre ascending."""
    metrics = genre_metrics(spark, data_dir)
    top = rel.top_rows(metrics, 5, [F.col("count").desc(), F.col("genre").asc()])
    return top.select(F.col("position").cast("int"), "genre", "count", "average_rating",
                      "average_sentiment_polarity")



# ---------------------------------------------------------------- catalog reports

def _app_totals(spark, data_dir) -> DataFrame:
    return sen.polarity_totals_by_app(_valid(spark, data_dir))


def _first_reviews(spark, data_dir, columns=None) -> DataFrame:
    return ordered.first_copies(_reviews(spark, data_dir), columns)


def top_apps_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed catalog apps of each category."""
    return reports.top_apps_by_category(_catalog(spark, data_dir), 10)


def category_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """App counts and mean rating by category and content rating, with subtotals."""
    return reports.category_rating_rollup(_catalog(spark, data_dir))


def content_type_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """App counts and mean price over every (type, content rating) combination and totals."""
    return reports.content_type_cube(_catalog(spark, data_dir))


def genre_explode_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per single genre with review-weighted polarity."""
    return reports.genre_explode_metrics(_catalog(spark, data_dir), _app_totals(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of apps listing each pair of single genres together."""
    return reports.genre_cooccurrence(_catalog(spark, data_dir))


def rating_median_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rating quartiles per category."""
    return reports.rating_quartiles_by_category(_catalog(spark, data_dir))


def content_rating_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps per content rating, one column per rating, per category."""
    return reports.content_rating_pivot(_catalog(spark, data_dir))


def rank_apps_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense and percent rank of rated apps within their categories."""
    return reports.rank_apps_in_category(_catalog(spark, data_dir))


def monthly_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps per month of last update, with a running total."""
    return reports.monthly_update_activity(_catalog(spark, data_dir))


def weighted_rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-weighted mean rating per category."""
    return reports.weighted_rating_by_category(_catalog(spark, data_dir))


def price_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euro price statistics of paid apps per category."""
    return reports.price_stats_by_category(_catalog(spark, data_dir))


def min_android_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog apps per minimum OS version."""
    return reports.min_android_version(_catalog(spark, data_dir))


def category_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sentiment label among reviews per category."""
    first = _first_reviews(spark, data_dir, ["app", "sentiment", "received_at"])
    return reports.category_sentiment_share(_catalog(spark, data_dir), first)


def polarity_outlier_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps whose mean polarity is an outlier within a category."""
    return reports.polarity_outlier_apps(_catalog(spark, data_dir), _app_totals(spark, data_dir))


# ---------------------------------------------------------------- review reports

def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first received copy of every review."""
    return _first_reviews(spark, data_dir)


def app_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: review counts by sentiment label and mean subjectivity."""
    first = _first_reviews(spark, data_dir, ["app", "sentiment", "sentiment_subjectivity",
                                             "received_at"])
    return rrep.app_sentiment_summary(first)


def polarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid polarity counts in twenty bins over [-1, 1]."""
    return rrep.polarity_histogram(_valid(spark, data_dir))


def review_length_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text length statistics per sentiment label."""
    first = _first_reviews(spark, data_dir, ["sentiment", "translated_review", "received_at"])
    return rrep.review_length_by_sentiment(first)


def late_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, late rows, undated rows and redeliveries."""
    return rrep.late_review_report(_reviews(spark, data_dir))


def rolling_7day_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and posting day: reviews that day and in the seven days ending that day."""
    first = _first_reviews(spark, data_dir, ["app", "posted_at", "received_at"])
    return rrep.rolling_7day_reviews(first)


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive word frequencies over review texts."""
    first = _first_reviews(spark, data_dir, ["translated_review", "received_at"])
    return rrep.review_word_counts(first)


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of posting-to-receipt delay."""
    first = _first_reviews(spark, data_dir, ["sentiment", "posted_at", "received_at"])
    return rrep.delay_percentiles(first)


def approx_distinct_apps_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewed apps per posting day."""
    return rrep.approx_distinct_apps_per_day(_reviews(spark, data_dir))


def heavy_hitter_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps with at least one percent of all review rows."""
    return rrep.heavy_hitter_apps(_reviews(spark, data_dir))


def review_sample_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified sample of first review copies by sentiment label."""
    return rrep.review_sample_by_sentiment(_first_reviews(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles per raw category."""
    return sketches.approx_rating_quantiles(_listings(spark, data_dir))


# ---------------------------------------------------------------- listings over time

def latest_listing_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's most recently scraped listing row."""
    return hist.latest_listing_per_app(_listings(spark, data_dir))


def review_count_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each app's review count between consecutive scrapes."""
    return hist.review_count_growth(_listings(spark, data_dir))


def apps_in_both_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps scraped both before and after 1 May 2018."""
    return hist.apps_in_both_halves(_listings(spark, data_dir))


def apps_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps scraped before 1 May 2018 and never after."""
    return hist.apps_dropped(_listings(spark, data_dir))


def category_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps listed under more than one category."""
    return hist.category_migration(_listings(spark, data_dir))


def listing_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of each app's tracked listing attributes, stored and merged into."""
    return history.maintain_listing_history(spark, _listings(spark, data_dir), session.state_folder(
        spark, "listing_history_scd2", data_dir))


def rating_trend_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's rating at each scrape with its change, to spot sudden drops."""
    return app_updates.rating_trend_by_app(_listings(spark, data_dir))


def catalog_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps that the scrapes since 1 May 2018 added to the catalog, removed or changed."""
    listings = _listings(spark, data_dir)
    old = listings.where(F.col("scraped_at") < utc_instant(2018, 5, 1))
    return app_updates.catalog_diff(cat.clean_catalog(old), cat.clean_catalog(listings))


def review_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, the time from a review to the next update, to see how fast developers react."""
    return app_updates.review_response_latency(_reviews(spark, data_dir), _listings(spark, data_dir))


def update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review polarity before and after each app update, to see if it pleased its users."""
    return app_updates.update_impact(_reviews(spark, data_dir), _listings(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of an app's euro price between consecutive scrapes."""
    return hist.price_change_history(_listings(spark, data_dir))


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listed apps per scrape month and category."""
    return hist.category_share_trend(_listings(spark, data_dir))


def review_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews with the listing in force when they were posted, written as a table."""
    path = session.state_folder(spark, "review_fact_table", data_dir) + "/facts"
    facts = review_facts.review_facts(_first_reviews(spark, data_dir), _listings(spark, data_dir))
    sinks.write_parquet(facts, path, codec="zstd")
    return sinks.read_parquet(spark, path, facts.schema)


def review_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reviews that best match each of some common complaints, from a stored word index."""
    path = session.state_folder(spark, "review_search", data_dir)
    review_search.write_index(_first_reviews(spark, data_dir, [similarity.TEXT, "app"]), path)
    return review_search.search(spark, path, review_search.SEARCHES)


def stored_daily_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many apps were reviewed in the week and month up to each day, from one stored
    sketch per day."""
    path = session.state_folder(spark, "daily_sketches", data_dir) + "/sketches"
    daily = sketches.daily_app_sketches(_reviews(spark, data_dir))
    sinks.write_parquet(daily, path, codec="zstd")
    return sketches.distinct_apps_until(sinks.read_parquet(spark, path, daily.schema))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words per category that most set negative reviews apart from positive ones."""
    return reports.complaint_words(_catalog(spark, data_dir), _first_reviews(
        spark, data_dir, ["app", "sentiment", similarity.TEXT]))


def match_review_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed app that each reviewed app name means."""
    return hist.match_review_apps(_listings(spark, data_dir), _reviews(spark, data_dir))


def scrape_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing faults per scrape day, marked where they are unusually frequent."""
    return quality.fault_alerts(_listings(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review app names that no listing carries."""
    return hist.orphan_reviews(_reviews(spark, data_dir), _listings(spark, data_dir))


def apps_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed apps that no review names."""
    return hist.apps_without_reviews(_listings(spark, data_dir), _reviews(spark, data_dir))


def app_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct app names that collide after Unicode, case and space normalization."""
    return hist.app_name_collisions(_listings(spark, data_dir), _reviews(spark, data_dir))


def copycat_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog apps whose names are at most two edits from that of a more reviewed app."""
    return lookalikes.copycat_apps(_catalog(spark, data_dir))


def similar_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalog app, the ten apps most like it."""
    return neighbors.similar_apps(catalog_with_sentiment(spark, data_dir))


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which an app's review sentiment shifted for good."""
    return change_points.sentiment_change_points(_reviews(spark, data_dir))


# ---------------------------------------------------------------- exports, sinks and publishing

def scan_apps_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing export lines parsed against the 13-column listing schema."""
    return exports.scan_listing_exports(tables.export_lines(spark, data_dir))


def scan_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review export lines parsed into five text columns."""
    return exports.scan_review_exports(tables.export_lines(spark, data_dir))


def quarantine_bad_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed export lines with their reason, written to a quarantine table."""
    path = session.state_folder(spark, "quarantine_bad_csv_lines", data_dir) + "/quarantine"
    sinks.write_parquet(exports.quarantine_bad_lines(tables.export_lines(spark, data_dir)),
                        path, codec="snappy")
    return sinks.read_parquet(spark, path)


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row with its faults; valid and faulty rows go to separate tables."""
    root = session.state_folder(spark, "validate_listings", data_dir)
    checked = quality.listing_faults(_listings(spark, data_dir))
    sinks.write_parquet(checked.where(F.col("is_valid")), f"{root}/valid", codec="snappy")
    sinks.write_parquet(checked.where(~F.col("is_valid")), f"{root}/quarantine", codec="snappy")
    return sinks.read_parquet(spark, f"{root}/valid").unionByName(
        sinks.read_parquet(spark, f"{root}/quarantine"))


def sink_csv_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best apps written as headed text with delimiter '§' and read back."""
    path = session.state_folder(spark, "sink_csv_delimited", data_dir) + "/best_apps"
    df = best_apps(spark, data_dir)
    sinks.write_delimited(df, path, "§")
    return sinks.read_delimited(spark, path, df.schema, "§")


def sink_csv_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid review polarities written as comma-separated text and read back."""
    path = session.state_folder(spark, "sink_csv_comma", data_dir) + "/valid_reviews"
    df = _valid(spark, data_dir)
    sinks.write_delimited(df, path, ",")
    return sinks.read_delimited(spark, path, df.schema, ",")


def sink_parquet_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched catalog written as gzip Parquet and read back."""
    path = session.state_folder(spark, "sink_parquet_compressed", data_dir) + "/store_cleaned"
    sinks.write_parquet(catalog_with_sentiment(spark, data_dir), path, codec="gzip")
    return sinks.read_parquet(spark, path)


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings (gzip Parquet) and reviews (CSV) published as named archives."""
    root = session.state_folder(spark, "publish_datasets", data_dir)
    datasets = [
        sinks.Dataset("listings_archive", _listings(spark, data_dir), "parquet",
                      {"compression": "gzip"}),
        sinks.Dataset("reviews_archive", _reviews(spark, data_dir), "csv", {"sep": ","}),
    ]
    sinks.publish(datasets, root)
    return sinks.row_counts(spark, datasets, root)


def describe_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the batch job's three outputs, with row and null counts; writes nothing."""
    return publish.describe_outputs(publish.named_outputs(_listings(spark, data_dir),
                                                          _reviews(spark, data_dir)))


def marketplace_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job: best apps, enriched catalog and genre metrics, published."""
    root = session.state_folder(spark, "marketplace_publish", data_dir)
    return publish.marketplace_publish(spark, _listings(spark, data_dir),
                                       _reviews(spark, data_dir), f"{root}/output",
                                       f"{root}/work")


def write_partitioned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched catalog written as Parquet partitioned by first category, counted back."""
    path = session.state_folder(spark, "write_partitioned_catalog", data_dir) + "/catalog"
    enriched = catalog_with_sentiment(spark, data_dir)
    first = F.coalesce(F.get(F.col("categories"), 0), F.lit("none"))
    sinks.write_parquet(enriched.withColumn("category", first), path, codec="gzip",
                        partition_by=["category"])
    schema = enriched.schema.add("category", "string")
    return (sinks.read_parquet(spark, path, schema).groupBy("category")
            .agg(F.count(F.lit(1)).alias("row_count")))


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files ingested into typed tables and a quarantine, one summary row per file."""
    return ingest.ingest_export_files(spark, tables.export_lines(spark, data_dir),
                                      session.state_folder(spark, "ingest_export_files", data_dir))



def incremental_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog maintained one scrape day at a time, resumable."""
    return incremental.incremental_catalog_merge(
        spark, _listings(spark, data_dir), session.state_folder(spark, "incremental_catalog_merge",
                                                         data_dir))



# ---------------------------------------------------------------- learned models

def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label predicted from review text for held-out reviews."""
    first = _first_reviews(spark, data_dir, [learning.TEXT, "sentiment", "received_at"])
    return learning.sentiment_classifier(
        first, session.run_folder(spark, "sentiment_classifier") + "/model")


def polarity_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity predicted from review text for held-out reviews."""
    first = _first_reviews(spark, data_dir, [learning.TEXT, "sentiment_polarity",
                                             "received_at"])
    return learning.polarity_regressor(
        first, session.run_folder(spark, "polarity_regressor") + "/model")


def app_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog apps grouped into k-means clusters of similar profile."""
    return learning.app_clusters(catalog_with_sentiment(spark, data_dir),
                                 session.run_folder(spark, "app_clusters_kmeans") + "/model")



def genre_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of single genres linked by apps listing them together."""
    return graph.genre_components(_catalog(spark, data_dir))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct reviews whose word sets are nearly the same."""
    first = _first_reviews(spark, data_dir, [similarity.TEXT, "received_at"])
    return similarity.near_duplicate_reviews(first)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the query of the same name returns, over views named
# after the input tables. The tests compare the Spark jobs with them.

_L = "listings"

BEST_APPS_SQL = f"SELECT * FROM {_L} WHERE rating >= 4.0"
FILTER_AT_LEAST_SQL = f"SELECT * FROM {_L} WHERE reviews >= 1000000"
FILL_NUMERIC_ZERO_SQL = (
    f"SELECT * REPLACE (CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating,"
    f" coalesce(reviews, 0) AS reviews) FROM {_L}"
)
FILTER_KNOWN_SIZE_SQL = f"SELECT * FROM {_L} WHERE suffix(size, 'k') OR suffix(size, 'M')"
UNION_ALL_SQL = (
    f"SELECT * REPLACE ({parsing.sql(parsing.SQL_SIZE_MB, 'size')} AS size) FROM {_L} "
    f"WHERE suffix(size, 'M') OR suffix(size, 'k')"
)
CONVERT_PRICE_SQL = (
    f"SELECT price, {parsing.sql(parsing.SQL_CONVERT_PRICE, 'price')} AS price_eur "
    f"FROM (SELECT DISTINCT price FROM {_L})"
)
NORMALIZE_SIZE_MB_SQL = (
    f"SELECT size, {parsing.sql(parsing.SQL_SIZE_MB, 'size')} AS size_mb "
    f"FROM (SELECT DISTINCT size FROM {_L})"
)
PARSE_LONG_DATE_SQL = (
    f"SELECT last_updated, {parsing.sql(parsing.SQL_LONG_DATE, 'last_updated')} AS last_updated_date "
    f"FROM (SELECT DISTINCT last_updated FROM {_L})"
)
PARSE_NUMERIC_SQL = (
    f"SELECT sentiment_polarity, v AS value, coalesce(isnan(v), false) AS is_nan FROM ("
    f"SELECT sentiment_polarity, {parsing.sql(parsing.SQL_PARSE_NUMERIC, 'sentiment_polarity')} AS v "
    f"FROM (SELECT DISTINCT sentiment_polarity FROM user_reviews))"
)
PARSE_INSTALLS_SQL = (
    f"SELECT installs, CASE WHEN regexp_matches(d, '^[0-9]+$') THEN TRY_CAST(d AS BIGINT) END "
    f"AS min_installs FROM (SELECT installs, regexp_replace(replace(installs, ',', ''), '\\+$', '') "
    f"AS d FROM (SELECT DISTINCT installs FROM {_L}))"
)
AVG_BY_GROUP_SQL = (
    f"SELECT category, CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END AS average_rating "
    f"FROM (SELECT category, avg(rating) AS a FROM {_L} GROUP BY category)"
)
COLLECT_SETS_BY_GROUP_SQL = (
    f"SELECT app, coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), [])"
    f" AS categories, coalesce(list_sort(list(DISTINCT genres) FILTER (WHERE genres IS NOT NULL)), [])"
    f" AS genres FROM {_L} GROUP BY app"
)
PREVIEW_ROWS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY count DESC, genre ASC) AS INT) AS position, * "
    f"FROM ({sen.GENRE_METRICS_SQL}) ORDER BY count DESC, genre ASC LIMIT 5"
)
