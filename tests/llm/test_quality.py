import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimsift.llm import queries
from claimsift.llm.quality import classify_quality, parse_site, with_site_priors
from claimsift.sources.tables import table_path
from tests.helpers import read_records
from tests.llm.corpora import make_prose, make_documents_df

LABELS_SCHEMA = "doc_id long, quality int"


def compute_path_priors(spark, sites):
    """Return the mean host and path priors per path, given (host, path, n_good, n_bad) tuples."""
    rows = [
        (h, p, float(n < n_good))
        for h, p, n_good, n_bad in sites
        for n in range(n_good + n_bad)
    ]
    scores_df = spark.createDataFrame(rows, "host string, path string, belief double")
    means_df = (
        with_site_priors(scores_df).groupBy("path").avg("host_prior", "path_prior")
    )
    return {
        path: (host_prior, path_prior)
        for path, host_prior, path_prior in means_df.collect()
    }


def test_scores_every_row_and_classifies_labelled_rows_accurately(spark, corpus):
    rows = queries.quality_scores(spark, corpus).collect()
    docs = read_records(corpus, "documents")
    assert Counter(row.doc_id for row in rows) == Counter(doc["doc_id"] for doc in docs)
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in rows)
    predictions = {row.doc_id: row.kept for row in rows if row.doc_id is not None}
    labels = [
        row for row in read_records(corpus, "labels") if row["quality"] is not None
    ]
    misclassified = [
        row
        for row in labels
        if predictions.get(row["doc_id"], row["quality"]) != row["quality"]
    ]
    assert len(misclassified) <= 0.03 * len(labels)


def test_classifies_held_out_documents_with_capped_training_sample(spark, data_dir):
    docs_df, labels_df = (
        spark.read.parquet(table_path(data_dir, n)) for n in ("documents", "labels")
    )
    site_columns = F.col("source"), F.col("lang")
    scored_df = classify_quality(
        docs_df, labels_df.where("doc_id % 2 = 0"), *site_columns, max_examples=150
    )
    held_out = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").groupBy(
        "quality"
    )
    retention_rate = dict(held_out.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert retention_rate[1] >= 0.98 and retention_rate[0] <= 0.1


def test_sparse_site_priors_shrink_towards_parent_prior(spark):
    priors = compute_path_priors(
        spark,
        [
            *((f"fine{n}", f"fine{n}/", 90, 10) for n in range(6)),
            ("spam", "spam/shop", 4, 196),
            ("spam", "spam/blog", 120, 80),
            ("spam", "spam/new", 1, 0),
            ("tiny", "tiny/", 0, 2),
            ("lone", "lone/", 0, 1),
        ],
    )
    corpus_rate = (665 + 1) / (1004 + 2)
    assert priors["lone/"] == pytest.approx((corpus_rate, corpus_rate))
    assert priors["spam/shop"][0] < 0.35 < priors["tiny/"][0] < corpus_rate
    assert priors["spam/shop"][1] < 0.1 and priors["spam/blog"][1] > 0.5
    assert priors["spam/new"][1] == pytest.approx(priors["spam/new"][0])


def test_sites_within_sampling_noise_are_pooled(spark):
    sites = [
        (host, host, n_good, 10 - n_good) for host, n_good in zip("abcd", (4, 5, 5, 6))
    ]
    priors = compute_path_priors(spark, sites)
    assert all(prior == pytest.approx((0.5, 0.5)) for prior in priors.values())


def test_site_prior_determines_prediction_for_identical_texts(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(spark, [make_prose(30, 0)] * 200).withColumn(
        "url",
        F.expr(
            "if(doc_id % 2 = 0, 'https://WWW.good.test/a/1', 'http://bad.test/a/2')"
        ),
    )
    noisy_site_labels = [(n, int(n % 2 == (rng.random() < 0.1))) for n in range(150)]
    labels_df = spark.createDataFrame(noisy_site_labels, LABELS_SCHEMA)
    rows = classify_quality(docs_df, labels_df, *parse_site(F.col("url"))).collect()
    assert all(row.kept == (row.doc_id % 2 == 0) for row in rows)


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = make_documents_df(spark, ["a", None])
    null_column = F.lit(None).cast("string")
    rows = classify_quality(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), null_column, null_column
    ).collect()
    assert [(row.score, row.kept) for row in rows] == [(0.5, True)] * 2


def test_parse_site_returns_host_and_top_level_directory(spark):
    urls = ["https://WWW.a.test/news/1?x", "http://a.test/1", "%%", None]
    urls_df = spark.createDataFrame(urls, "string")
    expected = [("a.test", "news"), ("a.test", ""), (None, None), (None, None)]
    assert urls_df.select(*parse_site(F.col("value"))).collect() == expected
