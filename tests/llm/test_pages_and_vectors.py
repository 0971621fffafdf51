"""Web archives and vectors that the tests build, compared with plain computations."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from tenantkit.llm import vectors, warc
from tenantkit.llm.components import connected_components
from tenantkit.llm.staging import work_folder


def test_archives_round_trip(spark):
    # Made-up pages: a repeated payload, empty and null ones, a null id and address.
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://c/\r\nX: y", "é\r\n\r\nother"), (4, "d", None), (5, "e", ""), (None, "f", "same"), (2, "g", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_folder(spark, "archives")
    records = warc.resolve_revisits(warc.archive_pages(frame, f"{folder}/a", "2026-01-01T00:00:00Z"))
    found = warc.read_archives(warc.rewrite_archives(records, f"{folder}/a", f"{folder}/b"), f"{folder}/b").collect()
    assert len(found) == len(pages)
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    same = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found if r.payload_digest == digest)
    assert same == [(0, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "revisit", 2)]
    assert {(r.page_id, r.payload_bytes, r.refers_to) for r in found if r.payload_bytes != 4} == {(3, 11, None), (4, 0, 5), (5, 0, None)}
    nothing = warc.archive_pages(frame.limit(0), f"{folder}/c", "2026-01-01T00:00:00Z")
    assert warc.rewrite_archives(warc.resolve_revisits(nothing), f"{folder}/c", f"{folder}/d").count() == 0


def test_damaged_payloads_are_noticed(spark):
    # Made-up pages; the second archive record is altered on purpose, with its headers as they were.
    folder = work_folder(spark, "archives")
    records = warc.archive_pages(spark.createDataFrame([(1, "a", "whole page")], "page_id long, url string, html string"), folder, "2026-01-01T00:00:00Z")
    place = records.first()
    with open(place.path, "rb") as archive:
        record = warc._read_member(archive, place.offset, place.length)
    assert warc.parse_record(record)[2] == b"whole page"
    assert warc.read_archives(records, folder).count() == 1
    altered = warc._member(record.replace(b"whole page", b"whole pag3"))
    with open(place.path, "ab") as archive:
        archive.write(altered)
    damaged = spark.createDataFrame([(place.path, place.offset + place.length, len(altered))], "path string, offset long, length long")
    with pytest.raises(PythonException, match="damaged"):
        warc.read_archives(damaged, folder).collect()


def test_vectors_match_brute_force(spark):
    random = np.random.default_rng(0)
    x = random.normal(size=(300, 20))
    near = x[:100] + random.normal(size=(100, 20)) * 0.12
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([x, near, x[:5], 3 * x[5:8]]))]
    odd = [(900, None), (901, [0.0] * 20), (902, [float("nan")] * 20), (903, [None] * 20), (904, []), (905, [1.0])]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[k].n_links for k in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum() > 0
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vectors.near_duplicate_vectors(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(1, 60)]
    edges = chain + [(500, k) for k in range(501, 560)] + [(7, 7), (1000, 559)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {roots[k] for k in range(1, 61)} == {1} and {roots[k] for k in [*range(500, 560), 1000]} == {500}
