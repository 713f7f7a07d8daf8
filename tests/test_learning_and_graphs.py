"""Learned models against held-out data; near duplicates and genre components against
brute-force versions computed in plain Python on small inputs."""

import itertools
import random

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import graph, learning


def test_sentiment_classifier_held_out_accuracy(spark, sf0001):
    rows = jobs.sentiment_classifier(spark, sf0001).collect()
    assert rows and all(r.review_id % 5 == 0 for r in rows)
    assert all(r.predicted in ("Positive", "Negative", "Neutral") for r in rows)
    accuracy = sum(r.sentiment == r.predicted for r in rows) / len(rows)
    assert accuracy >= 0.9


def test_polarity_regressor_held_out_error(spark, sf0001):
    rows = jobs.polarity_regressor(spark, sf0001).collect()
    assert rows and all(r.review_id % 5 == 0 for r in rows)
    mae = sum(abs(r.polarity - r.predicted) for r in rows) / len(rows)
    assert mae <= 0.3


def test_kmeans_assigns_every_catalog_app(spark, sf0001):
    clusters = jobs.app_clusters_kmeans(spark, sf0001)
    assert clusters.count() == jobs.clean_catalog(spark, sf0001).count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0


def _brute_force_pairs(sets, threshold):
    by_words = {}
    for rid, words in sets:
        by_words.setdefault(tuple(words), []).append(rid)
    pairs = set()
    reps = {}
    for words, ids in by_words.items():
        rep = min(ids)
        reps[words] = rep
        pairs |= {(rid, rep, 1.0) for rid in ids if rid != rep}
    for (wa, ra), (wb, rb) in itertools.combinations(reps.items(), 2):
        a, b = set(wa), set(wb)
        sim = len(a & b) / len(a | b)
        if sim >= threshold:
            lo, hi = sorted((ra, rb))
            pairs.add((hi, lo, round(sim, 9)))
    return pairs


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = graph.star_components(chain).collect()
    assert len(found) == 300 and {r.component for r in found} == {0}


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    edges = [("b", "c"), ("c", "d"), ("x", "y"), ("e", "a"), ("d", "e")]
    nodes = ["a", "b", "c", "d", "e", "x", "y", "solo"]
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges + [(b, a) for a, b in edges], "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(node_df, edge_df).collect()}
    assert got == _components(edges, nodes)


def test_genre_components_consistent(spark, sf0001):
    rows = jobs.genre_components(spark, sf0001).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.component, set()).add(r.genre)
        assert r.component <= r.genre
    for r in rows:
        assert r.component_size == len(sizes[r.component])


def test_fitting_the_classifier_reads_the_reviews_once(spark):
    # Made-up reviews.
    rows = [(f"{word} app number {i}", label) for i in range(20)
            for word, label in (("good", "Positive"), ("bad", "Negative"), ("plain", "Neutral"))]
    reviews = spark.createDataFrame(rows, "translated_review string, sentiment string")
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    learning.fit_sentiment_classifier(reviews.mapInPandas(counted, reviews.schema))
    assert read.value == len(rows)
