"""A small hand-worked fixture through the whole batch job, read from CSV files.

The rows are made up for the test; the expected values were worked out by hand from the
cleaning rules (set merge, independent maxima, float32 prices and sizes, zero fills, the
review-weighted genre metrics).
"""

import math

import pytest

from marketlens.operators import catalog, relational, sentiment
from marketlens.sources import csv_files

APPS = """App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver
Alpha,ART,4.5,100,19M,"10,000+",Free,0,Everyone,Art,"January 7, 2018",1.0,4.0 and up
Alpha,FAMILY,4.5,100,19M,"10,000+",Free,0,Everyone,Art;Play,"January 7, 2018",1.0,4.0 and up
Bravo,TOOLS,4.0,50,500k,"1,000+",Paid,$4.99,Everyone,Tools,"March 1, 2018",2.0,4.1 and up
Bravo,TOOLS,4.0,70,500k,"1,000+",Paid,$4.99,Everyone,Tools,"February 1, 2018",2.0,4.1 and up
Charlie,TOOLS,NaN,,8.7M,10+,Free,0,Teen,Tools,"May 12, 2017",1.1,5.0 and up
Delta,GAME,4.8,900,Varies with device,"100,000+",Free,0,Teen,Arcade,"June 3, 2018",3.0,4.4 and up
Echo,GAME,3.5,10,2M,100+,Free,0,Everyone,Arcade,"July 4, 2018",1.0,4.0 and up
Echo,FAMILY,3.5,20,2M,100+,Free,0,Everyone,Arcade,"July 4, 2018",1.0,4.0 and up
Foxtrot,,,5,1M,5+,Paid,n/a,Everyone,,not a date,1.0,4.0 and up
Golf,2.5,12,4.0M,500+,Free,0,Everyone,,"April 9, 2018",1.2,4.0 and up
"""

REVIEWS = """App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity
Alpha,Good,Positive,0.5,0.5
Alpha,nan,nan,nan,nan
Bravo,Great,Positive,1.0,0.75
Bravo,Fine,Positive,0.25,0.5
Bravo,Bad,Negative,-0.5,0.5
Charlie,nan,nan,nan,nan
Delta,Fun,Positive,0.75,0.5
Echo,Odd,Neutral,junk,0.0
Echo,,,,
Zulu,Meh,Neutral,0.0,0.0
"""


@pytest.fixture()
def inputs(spark, tmp_folder):
    with open(f"{tmp_folder}/apps.csv", "w", encoding="utf-8") as f:
        f.write(APPS)
    with open(f"{tmp_folder}/reviews.csv", "w", encoding="utf-8") as f:
        f.write(REVIEWS)
    apps = csv_files.read_listings_csv(spark, f"{tmp_folder}/apps.csv", escape='"')
    reviews = csv_files.read_reviews_csv(spark, f"{tmp_folder}/reviews.csv", escape='"')
    return apps, reviews


def test_best_apps(inputs):
    apps, _ = inputs
    got = sorted(r.app for r in relational.filter_at_least(apps, "rating", 4.0).collect())
    assert got == ["Alpha", "Alpha", "Bravo", "Bravo", "Charlie", "Delta", "Golf"]


def test_valid_reviews_and_means(inputs):
    _, reviews = inputs
    valid = sentiment.valid_review_polarity(reviews)
    assert valid.count() == 6
    means = {r.app: r.average_sentiment_polarity
             for r in sentiment.avg_polarity_by_app(valid).collect()}
    assert means == {"Alpha": 0.5, "Bravo": 0.25, "Delta": 0.75, "Zulu": 0.0}


def test_enriched_catalog(inputs):
    apps, reviews = inputs
    means = sentiment.avg_polarity_by_app(sentiment.valid_review_polarity(reviews))
    rows = {r.app: r for r in sentiment.catalog_with_sentiment(
        catalog.clean_catalog(apps), means).collect()}
    assert sorted(rows) == ["Alpha", "Bravo", "Charlie", "Echo", "Foxtrot"]
    a, b, c, e, f = (rows[k] for k in ["Alpha", "Bravo", "Charlie", "Echo", "Foxtrot"])
    assert a.categories == ["ART", "FAMILY"] and a.genres == ["Art", "Art;Play"]
    assert (a.size, a.price, a.average_sentiment_polarity) == (19.0, 0.0, 0.5)
    assert (b.categories, b.reviews, str(b.last_updated)) == (["TOOLS"], 70, "2018-03-01")
    assert b.size == 0.5 and b.price == 4.490999794006348
    assert (c.rating, c.reviews, c.size) == (0.0, 0, 8.699999809265137)
    assert (e.categories, e.reviews, e.rating) == (["FAMILY"], 20, 3.5)
    assert (f.categories, f.genres, f.price, f.last_updated) == ([], [], 0.0, None)


def test_genre_metrics(inputs):
    apps, reviews = inputs
    rows = {tuple(r.genre): r for r in sentiment.genre_metrics(
        catalog.clean_catalog(apps), sentiment.valid_review_polarity(reviews)).collect()}
    assert set(rows) == {("Art", "Art;Play"), ("Tools",), ("Arcade",), ()}
    tools = rows[("Tools",)]
    assert (tools["count"], tools.average_rating, tools.average_sentiment_polarity) == (4, 3.0, 0.25)
    assert rows[("Arcade",)].average_sentiment_polarity is None
    assert (rows[()]["count"], rows[()].average_rating) == (1, 0.0)
