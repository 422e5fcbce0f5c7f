"""Archives and vector searches against brute force, on made-up rows."""

import numpy as np

from pyspark.sql import functions as F
from threadline.llm import embedding_groups, top_vectors, warc


def test_archive_gives_back_every_page(spark, scratch):
    rows = [(i, f"http://example.org/{i} \n", "<p>é</p>" * (i % 5)) for i in range(40)]
    rows += [(50, None, None), (None, "http://example.org/", "<p>alone</p>"), (7, "http://again", "<p>é</p>" * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write(pages, f"{scratch}/a", range_bytes=200, file_bytes=600)
    warc.write(pages.repartition(3), f"{scratch}/b", range_bytes=200, file_bytes=600)
    last: dict = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    found = warc.read(spark, f"{scratch}/a").collect()
    assert len(found) == len(rows)
    assert {(r.page_id, r.html) for r in found if r.record_type == "response"} == {
        (None if i < 0 else i, html) for html, i in last.items()}
    payload = {i: html or "" for i, _, html in rows}
    assert all(r.refers_to == last[payload[r.page_id]] for r in found if r.record_type == "revisit")
    assert all(r.payload_bytes == len(payload[r.page_id].encode()) for r in found)
    files = [spark.read.format("binaryFile").load(f"{scratch}/{x}/*.warc.gz").select(
        F.regexp_extract("path", "[^/]+$", 0), F.sha2("content", 256)).collect() for x in "ab"]
    assert sorted(files[0]) == sorted(files[1]) and len(files[0]) > 1
    warc.write(pages.limit(0), f"{scratch}/none")
    assert warc.read(spark, f"{scratch}/none").count() == 0


def vectors(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((60, 16))
    near = base[:1] + 0.05 * draw.standard_normal((150, 16))
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([base, near, np.tile(base[1], (40, 1))]))]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (None, rows[1][1])]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_near_groups_equal_brute_force_also_in_split_cells(spark):
    rows, table = vectors(spark)
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    for _ in range(10):
        group = np.where(near, group[None, :], len(rows)).min(axis=1)
    for cell_rows in (1000, 40):
        found = {r.vec_id: r for r in embedding_groups.near_groups(table, cell_rows=cell_rows).collect()}
        assert [found[i].component_id for i, _ in rows] == group.tolist()
        links = np.array([found[i].n_links for i, _ in rows])
        assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.97 * (near.sum() - len(rows))
        assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 904))
    assert embedding_groups.near_groups(table.limit(0)).count() == 0


def test_links_near_the_threshold_are_found(spark):
    draw = np.random.default_rng(3)
    a, b = draw.standard_normal((2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = np.linspace(0.9001, 0.95, len(a))[:, None]
    pairs = np.stack([a, cosine * a + np.sqrt(1 - cosine ** 2) * b], axis=1).reshape(-1, 64)
    for kind in ("float", "double"):
        table = spark.createDataFrame(list(enumerate(pairs.tolist())), f"vec_id long, embedding array<{kind}>")
        found = embedding_groups.near_groups(table).toPandas()
        assert (found.n_links <= 1).all() and found.n_links.mean() >= 0.9
        assert (found.component_id == found.vec_id - found.vec_id % 2 * found.n_links).all()


def test_top_k_equals_brute_force_with_ties(spark):
    rows, table = vectors(spark)
    levels = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for q in range(0, len(rows), 50):
        ranked = sorted((-int(levels[q] @ levels[i]), i) for i in range(len(rows)) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    found = top_vectors.top_k(table.where("vec_id < 900 or vec_id > 901"), F.col("vec_id") % 50 == 0,
                              range_rows=64, block_rows=8, query_rows=2)
    assert sorted(map(tuple, found.where("vec_id < 900 and query_id < 900").collect())) == expected
    assert top_vectors.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_an_empty_vector_meets_only_empty_vectors(spark):
    table = spark.createDataFrame([(0, []), (1, []), (50, [0.5]), (51, [0.25]), (2, None)], "vec_id long, embedding array<double>")
    found = top_vectors.top_k(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0), (50, 1, 51, 128 * 64)]
