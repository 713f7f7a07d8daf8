"""Rules of the catalog's steps and of CSV reading, on rows worked out by hand.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest

from marketlens import jobs
from marketlens.operators import catalog, listing_history, review_facts
from marketlens.schemas import LISTINGS, USER_REVIEWS
from marketlens.sources.csv_files import read_reviews_csv

DAY = dt.date(2018, 1, 7)
MERGED = ("app string, rating double, reviews long, size string, installs string, app_type string, "
          "price double, content_rating string, last_updated date, current_ver string, "
          "android_ver string, categories array<string>, genres array<string>")
BASE = {"app": "Alpha", "rating": 4.0, "reviews": 10, "size": "5M", "installs": "10+",
        "app_type": "Free", "price": 1.0, "content_rating": "Everyone", "last_updated": DAY,
        "current_ver": "1.0", "android_ver": "4.0", "categories": ["ART"], "genres": ["Art"]}


def merged(spark, *changes):
    return spark.createDataFrame([tuple((BASE | change).values()) for change in changes], MERGED)


#: Each pair differs in one column; the first is preferred, whatever comes later in the order.
PREFERENCES = [
    ({"reviews": 11, "last_updated": None}, {"reviews": 10}),
    ({"reviews": 0}, {"reviews": None, "last_updated": dt.date(2020, 1, 1)}),
    ({"last_updated": dt.date(2018, 1, 8), "rating": 1.0}, {}),
    ({"last_updated": dt.date(1960, 1, 1), "rating": 1.0}, {"last_updated": None}),
    ({"rating": 4.5, "size": "9M"}, {}),
    ({"size": "19M", "installs": "9+"}, {"size": "5M"}),
    ({"size": "5M", "installs": "9+"}, {"size": None, "installs": "1+"}),
    ({"installs": "1+", "app_type": "Paid"}, {}),
    ({"app_type": "Free", "price": 9.0}, {"app_type": "Paid"}),
    ({"price": 0.5, "content_rating": "Teen"}, {}),
    ({"price": 9.0, "content_rating": "Teen"}, {"price": None}),
    ({"content_rating": "Adults", "current_ver": "9"}, {}),
    ({"current_ver": "0.9", "android_ver": "9"}, {}),
    ({"android_ver": "3.0", "categories": ["ZOO"]}, {}),
    ({"categories": ["ARCADE"], "genres": ["Zoo"]}, {}),
    ({"genres": ["Action"]}, {}),
]


@pytest.mark.parametrize(("best", "other"), PREFERENCES)
def test_an_app_keeps_the_preferred_row(spark, best, other):
    for changes in ((best, other), (other, best)):
        row = catalog.dedupe_by_key(merged(spark, *changes)).collect()
        assert [r.asDict() for r in row] == [BASE | best]


def test_categories_merge_only_where_all_else_is_equal(spark):
    at = dt.datetime(2018, 3, 1)
    row = ["Alpha", "ART", 4.5, 100, "19M", "1+", "Free", "0", "Everyone", "Art", DAY, "1.0", "4.0", at]
    schema = ", ".join(f"{f.name} {'date' if f.name == 'last_updated' else f.dataType.simpleString()}"
                       for f in LISTINGS)

    def groups(**changes):
        other = dict(zip(LISTINGS.names, row)) | {"category": "FAMILY", "genres": "Play"} | changes
        rows = spark.createDataFrame([tuple(row), tuple(other.values()), tuple(row)], schema)
        return sorted((r.categories, r.genres) for r in catalog.merge_categories_genres(rows).collect())

    assert groups() == groups(scraped_at=dt.datetime(2018, 4, 1)) == [(["ART", "FAMILY"], ["Art", "Play"])]
    assert groups(category=None, genres=None) == [(["ART"], ["Art"])]
    for name, value in {"app": "alpha", "rating": float("nan"), "reviews": 101, "size": None, "price": "0.0",
                        "installs": "2+", "app_type": "Paid", "content_rating": "Teen", "android_ver": "5",
                        "last_updated": None, "current_ver": "1.1"}.items():
        assert groups(**{name: value}) == [(["ART"], ["Art"]), (["FAMILY"], ["Play"])], name


def test_snapshots_take_each_maximum_on_its_own(spark):
    newer = dt.date(2018, 5, 1)
    rows = merged(spark, {"reviews": 50}, {"last_updated": newer}, {"reviews": None, "last_updated": None},
                  {"genres": ["Art", "Play"], "reviews": 900}, {"rating": 3.0, "reviews": 800})
    found = {(r.rating, tuple(r.genres)): (r.reviews, r.last_updated)
             for r in catalog.collapse_snapshots(rows).collect()}
    assert found == {(4.0, ("Art",)): (50, newer), (4.0, ("Art", "Play")): (900, DAY),
                     (3.0, ("Art",)): (800, DAY)}


def test_review_lines_of_any_shape_are_read(spark, tmp_path):
    # Deliberately short, long and quoted lines.
    (tmp_path / "reviews.csv").write_text(
        "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity\n"
        'Alpha,"good, really",Positive,0.5,0.25\n'
        "Bravo,short\n"
        "Charlie,long,Neutral,0.0,0.0,extra,more\n"
        "Delta,nan,nan,nan,nan\n", encoding="utf-8")
    rows = [tuple(r) for r in read_reviews_csv(spark, str(tmp_path / "reviews.csv")).collect()]
    assert rows == [("Alpha", "good, really", "Positive", "0.5", "0.25"),
                    ("Bravo", "short", None, None, None), ("Charlie", "long", "Neutral", "0.0", "0.0"),
                    ("Delta", "nan", "nan", "nan", "nan")]


def test_names_collide_by_case_space_and_unicode_form(spark):
    def table(*names):
        return spark.createDataFrame([(name,) for name in names], "app string")

    found = listing_history.app_name_collisions(
        table("Café  One", "cafe one", "Solo", None), table("café one ", "CAFÉ ONE", None))
    assert [(sorted(r.names), r.name_count) for r in found.collect()] == [
        (sorted(["Café  One", "café one ", "CAFÉ ONE"]), 3)]


def test_review_names_match_the_app_that_they_mean(spark):
    listed = spark.createDataFrame([(name,) for name in (
        "Café One", "Café One", "CAFÉ ONE", "Two", "two", None)], "app string")
    reviewed = spark.createDataFrame([(1, "Two"), (1, "Two"), (2, "Two"), (3, "café  one"), (4, "TWO"),
                                      (5, "Three"), (6, None)], "review_id long, app string")
    found = {tuple(r) for r in listing_history.match_review_apps(listed, reviewed).select(
        "app", "listing_app", "match", "reviews").collect()}
    assert found == {("Two", "Two", "exact", 2), ("café  one", "Café One", "normalized", 1),
                     ("TWO", "Two", "normalized", 1), ("Three", None, "none", 1)}


def test_partitioned_catalog_counts_each_first_category(spark, sf0001):
    counts = {}
    for row in jobs.catalog_with_sentiment(spark, sf0001).collect():
        first = row.categories[0] if row.categories else "none"
        counts[first] = counts.get(first, 0) + 1
    assert {r.category: r.row_count for r in
            jobs.write_partitioned_catalog(spark, sf0001).collect()} == counts


def test_a_review_takes_the_listing_in_force(spark):
    def at(day, hour=0, micros=0):
        return dt.datetime(2018, 3, day, hour, 0, 0, micros, tzinfo=dt.timezone.utc)

    def listing(app, when, version, reviews=1):
        return (app, "ART", 4.0, reviews, "1M", "1+", "Free", "$2.00", "Teen", "Art", "x", version, "4", when)

    listings = spark.createDataFrame([
        listing("Alpha", at(2, 5), "1"), listing("Alpha", at(2, 9), "2"), listing("Alpha", at(9), "3"),
        listing("Alpha", at(2, 9), "tie", reviews=0), listing(None, at(1), "none")], LISTINGS)
    posted = {1: at(2, 4), 2: at(2, 5), 3: at(2, 8), 4: at(2, 9), 5: at(5), 6: at(8, 23, 999_999),
              7: at(9), 8: None, 9: at(30)}
    rows = [(i, "Alpha", "t", "Neutral", "nan", "0", when, at(30)) for i, when in posted.items()]
    rows += [(20, None, "t", "Neutral", "0.5", "0", at(5), at(30)), (21, "alpha", "t", "Neutral", "1", "0",
                                                                     at(5), at(30))]
    found = {r.review_id: r for r in review_facts.review_facts(
        spark.createDataFrame(rows, USER_REVIEWS), listings).collect()}
    assert {i: r.current_ver for i, r in found.items()} == {
        1: None, 2: "1", 3: "1", 4: "2", 5: "2", 6: "2", 7: "3", 8: None, 9: "3", 20: None, 21: None}
    assert found[20].polarity == 0.5 and found[1].polarity is None and found[2].category == "ART"
