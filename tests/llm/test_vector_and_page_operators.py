"""Operators on vectors, links and pages, on small made-up rows with odd ones among them."""

import base64
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vicinity.llm import top_search, vector_links, warc_bundles
from vicinity.llm.graph import components
from vicinity.session import scratch_path

NAN, INFINITE = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors around some centres, with equal, null, zero, broken and short ones."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 8))
    rows = [c + rng.standard_normal(8) * rng.choice([0.05, 0.3]) for c in centres for _ in range(12)]
    rows = [r.tolist() for r in rows] + [rows[0].tolist()] * 3
    odd = [None, [0.0] * 8, [1.0] * 7 + [NAN], [1.0] * 7 + [INFINITE], [1.0] * 7 + [None], [1.0] * 3]
    return spark.createDataFrame(
        [(i, v, "x", 1) for i, v in enumerate([*rows, *odd], 1)],
        "vec_id long, embedding array<double>, key string, weight int",
    )


def usable_rows(vectors):
    return {
        r["vec_id"]: np.array(r["embedding"])
        for r in vectors.collect()
        if r["embedding"] and len(r["embedding"]) == 8
        and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }


def test_links_match_all_pairs(vectors):
    rows = {r["vec_id"]: r for r in vector_links.link_vectors(vectors).collect()}
    sound = {i: v / np.linalg.norm(v) for i, v in usable_rows(vectors).items() if v.any()}
    ids = np.array(list(sound))
    near = np.array(list(sound.values())) @ np.array(list(sound.values())).T >= 0.95
    np.fill_diagonal(near, False)
    group = ids.copy()
    while True:
        lower = np.where(near, group[None, :], group[:, None]).min(axis=1)
        if (lower == group).all():
            break
        group = np.minimum(lower, group)
    found = sum(rows[i]["n_links"] for i in ids)
    assert found <= near.sum() and found >= 0.99 * near.sum()
    assert np.mean([rows[i]["component_id"] == g for i, g in zip(ids, group, strict=True)]) >= 0.99
    for i in set(rows) - set(ids.tolist()):
        assert (rows[i]["n_links"], rows[i]["component_id"], rows[i]["kept"]) == (0, i, True)
    assert vector_links.link_vectors(vectors.limit(0)).count() == 0


def test_search_matches_all_scores(vectors):
    found = top_search.search(vectors, F.col("vec_id") % 20 == 0).collect()
    terms = {i: np.floor(64 * v).astype(int) for i, v in usable_rows(vectors).items()}
    expected = set()
    for q in (i for i in terms if i % 20 == 0):
        scores = sorted((-int(terms[q] @ v), i) for i, v in terms.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == expected


def test_each_length_of_vectors_links_by_itself(spark):
    """Most vectors have three components; those with two link as well, but not with longer ones."""
    rows = [(i, [1.0, float(i), 0.0]) for i in (1, 20, 21, 22)] + [(5, [1.0, 0.0]), (6, [1.0, 0.01])]
    rows += [(7, [1.0, 0.0, 0.0]), (8, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.link_vectors(vectors).collect()}
    assert found == {
        1: (0, 1), 20: (2, 20), 21: (2, 20), 22: (2, 20), 5: (1, 5), 6: (1, 5), 7: (0, 7), 8: (0, 8),
    }


def test_search_keeps_repeated_ids_and_all_lengths(spark):
    rows = [(20, [1.0, 0.0]), (20, [2.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])]
    rows += [(40, [1.0]), (3, [-1.0]), (60, []), (None, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in top_search.search(vectors, F.col("vec_id") % 20 == 0).collect())
    one = 64 * 64
    assert found == sorted(
        [(20, 1, 20, 2 * one), (20, 2, 1, one), (20, 3, 1, one), (20, 4, 2, 0)]
        + [(20, 1, 1, 2 * one), (20, 2, 1, 2 * one), (20, 3, 20, 2 * one), (20, 4, 2, 0)]
        + [(40, 1, 3, -one)]
    )


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, i) for i in range(1001, 1200)]
    links += [(5, 5), (2000, 2000), (None, 7), (1001, 1000)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 1 for i in range(1, 301)} | {i: 1000 for i in range(1000, 1200)}
    assert {r["node"]: r["component"] for r in found} == expected


def test_components_bear_links_that_change_when_read_again(spark):
    """A link may come out as (a, b) in one reading and as (b, a) in the next."""
    flip = F.rand() < 0.5
    links = spark.range(1, 400, 2).select(F.col("id").alias("x"), (F.col("id") + 1).alias("y"))
    links = links.withColumn("flip", flip).select(
        F.when(F.col("flip"), F.col("x")).otherwise(F.col("y")).alias("a"),
        F.when(F.col("flip"), F.col("y")).otherwise(F.col("x")).alias("b"),
    )
    assert components(links).count() == 400


def test_archives_give_pages_back(spark):
    html = ["<p>é</p>", None, "", "same", "same", "same", "x" * 3_000_000, "\r\n\r\n", "no id"]
    ids = [1, 2, 3, 9, 5, 7, 8, 4, None]
    pages = spark.createDataFrame(
        [(i, "http://a.example/\r\nX: y", h, "f") for i, h in zip(ids, html, strict=True)],
        "page_id long, url string, html string, file string",
    )
    rows = warc_bundles.archive_pages(pages, scratch_path(spark, "warc")).collect()
    text = dict(zip(ids, html, strict=True))
    first = {9: "5", 7: "5", 3: "2"}
    assert len(rows) == len(ids)
    for r in rows:
        page = None if r["page_id"] is None else int(r["page_id"])
        payload = (text[page] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), digest)
        assert r["refers_to"] == first.get(page)
        assert r["record_type"] == ("revisit" if page in first else "response")
        assert page in first or bytes(r["payload"]) == payload
    assert warc_bundles.archive_pages(pages.limit(0), scratch_path(spark, "warc")).count() == 0


def test_records_have_the_fields_that_archives_require():
    record = warc_bundles.page_record("7", "http://a.example/", b"<p>", None, "2024-05-06T07:08:09Z")
    headers, _, payload = warc_bundles.parse_record(record)
    assert {"warc-type", "warc-record-id", "warc-date", "content-length"} <= set(headers)
    assert (headers["warc-date"], payload) == ("2024-05-06T07:08:09Z", b"<p>")
