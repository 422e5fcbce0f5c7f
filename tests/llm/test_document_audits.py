"""Divergence, secret scan and manifest against plain versions. All texts, keys and passwords are made up for the tests."""

import hashlib
import os
import random
import re
from importlib import resources

import duckdb
import pytest
from pyspark.sql import functions as F

from threadline.llm import divergence, manifest, queries, secret_scan
from threadline.session import new_workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, place int"
WORDS = "Haus haus und der ÀB àb x漢字 don't a1b the THE of 42 -- é".split()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)
    made = [(i, " ".join(draw.choices(WORDS, k=draw.randrange(12))), draw.choice(["de", "en", None]),
             draw.choice(["a", "b", "é", "Z", None, ""]), i, "clash", 1) for i in range(300)]
    made += [(i, "one source holds many texts", "de", "a", 5, "clash", 1) for i in range(1000, 1300)]
    return made + [(None, None, None, None, None, None, None), (None, "no id", "de", "a", None, "x", 2), made[3], made[3],
                   (900, "", "fr", "alone", 0, "x", 1), (901, "never kept words", "it", "alone too", 0, "x", 1),
                   (902, "Haus " * 20_000, "de", "b", 100_000, "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def as_key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("name", ["docs", "empty"])
def test_divergence_equals_a_sum_over_all_terms(spark, docs, rows, name):
    table = docs if name == "docs" else docs.limit(0)
    found = divergence.audit(table, new_workspace(spark, "divergence")).collect()
    plain = duckdb.connect()
    plain.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    if name == "docs":
        plain.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", [r[:4] for r in rows])
    expected = plain.sql(resources.files("threadline.llm").joinpath("source_divergence.sql").read_text()).fetchall()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert bool(found) == (name == "docs")


def test_tree_sums_equal_sums_over_rows():
    """Two sources share a prefix, a third appears in some rows only; every row counts as often as it says."""
    import pyarrow as pa

    paths = [[(1, 9, 2), (2, 7, 3)], [(1, 9, 2), (2, 7, 3), (3, 5, 1)], [(1, 9, 2), (3, 5, 1)], [(2, 8, 3), (3, 5, 1)]]
    kind = pa.list_(pa.struct([("place", pa.int32()), ("p", pa.int64()), ("p0", pa.int64())]))
    batch = pa.record_batch([pa.array(["x"] * 4), pa.array([[dict(zip(("place", "p", "p0"), e)) for e in p] for p in paths], kind),
                             pa.array([1, 2, 3, 4])], names=["lang", "path", "words"])
    found, expected = {}, {}
    for part in divergence.shared_corrections(iter([batch])):
        for r in part.to_pylist():
            found[r["a"], r["b"]] = found.get((r["a"], r["b"]), 0) + r["shared"]

    def cost(p, q):
        return (p - q) ** 2 // q

    for times, path in enumerate(paths, 1):
        for a, p, p0 in path:
            for b, q, q0 in path:
                if a != b:
                    change = cost(p, q) - cost(p, q0) - cost(p0, q) + cost(p0, q0)
                    expected[a, b] = expected.get((a, b), 0) + times * change
    assert found == expected


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secrets_of(spark, texts):
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
             for r in secret_scan.found(table, tokenizer()).collect()}
    return [found[i] for i in range(len(texts))]


def test_secrets_of_every_kind_and_what_only_looks_random(spark):
    key = "q7Zr9LpX2mVt4KbN8sWd"
    hexadecimal = "0123456789abcdef01234567"
    cases = [
        ("é API_KEY = 'abc.def'", [("assign", "API_KEY = 'abc.def")]),
        ("token: abc", []), ("secret: token: abcdefg", []), ("mysecret=abcdef", [("assign", "secret=abcdef")]),
        ("pa\u017fsword=abcdef to\u212aen=abcdef", []),
        ("AKIA" + "B" * 16 + " AKIA" + "B" * 15, [("access", "AKIA" + "B" * 16)]),
        (f"x {hexadecimal}", [("hex", hexadecimal)]), (f"see {key} there", [("random", key)]),
        (f"token={key}", [("assign", f"token={key}")]),
        ("F" * 8 + "09A" * 8, []), ("3F2504E0-4F89-11D3-9A0C-0305E82C3301", []), ("2024-01-02_2024-01-03", []),
        ("data:image/png;base64," + key * 3, []), ("sha256-" + key * 2 + "abc=", []),
        ("HttpServletRequestWrapper3 get_user_account_by_id2 xkqzjvbnwpqrtyzx", []), (f"{key}é", []),
        (None, []), ("", []), (f"{key[:15]} " * 9000 + key * 4000, [("random", key * 4000)])]
    for (text, expected), spans in zip(cases, secrets_of(spark, [t for t, _ in cases])):
        assert spans == expected, text


def test_known_forms_equal_the_patterns_on_random_texts():
    draw = random.Random(3)
    parts = ["token", "Secret", "api_key", "APIKEY", "passwd", "=", ":", " ", "'", '"', "abc", "x" * 6, "AKIA", "B7" * 8,
             "0af3" * 6, "9", "é", "\n", "-", "."]
    patterns = [(r"(?ai:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                 lambda m: len(m[1]) >= 6), (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        expected = [(*m.span(), kind) for (p, valid), kind in zip(patterns, secret_scan.KINDS)
                    for m in re.finditer(p, text) if valid(m)]
        assert sorted(secret_scan.formed_spans(text)) == sorted(expected), text


def test_most_random_keys_are_found(spark):
    draw, letters = random.Random(11), "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = ["".join(draw.choices(letters, k=24)) for _ in range(500)]
    found = secrets_of(spark, [f"connect with {k} now" for k in keys])
    assert sum(spans == [("random", k)] for spans, k in zip(found, keys)) >= 495


def test_redacted_texts_keep_every_column(spark):
    table = spark.createDataFrame([(1, "token=abcdef!", "s"), (2, None, "t")], "doc_id long, text string, spans string")
    assert sorted(map(tuple, secret_scan.redacted(table, tokenizer()).collect())) == [(1, "[ASSIGN]!", "s"), (2, None, "t")]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes):
    """The root over a list of digests, and for every one the neighbours (before, after) on each level."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for i in below[node]:
                    steps[i].append((nodes[run.start:node], nodes[node + 1:run.stop]))
        nodes = [digest(*nodes[r.start:r.stop]) for r in runs]
        below = [sum((below[node] for node in run), []) for run in runs]
    return nodes[0], steps


def test_manifest_equals_a_tree_built_in_memory(spark, docs, rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees.append((members, *grown([leaf(r, r[1]) for r in members])))
    root, upper = grown([subroot for _, subroot, _ in trees])
    expected = []
    for (members, subroot, steps), above in zip(trees, upper):
        for row, own in zip(members, steps):
            changed = row[1] is not None and row[0] is not None and row[0] % 2 == 0
            up = leaf(row, row[1].replace("H", "h") if changed else row[1])
            for before, after in own + above:
                up = digest(*before, up, *after)
            named = digest(*(d for before, after in own + above for d in before + after))
            expected.append((row[0], leaf(row, row[1]), subroot, root, named, up))
    altered = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("H"), F.lit("h")))
    found = manifest.proofs(docs, new_workspace(spark, "manifest"), altered=altered).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("steps")),
        manifest.folded(F.col("altered_leaf"), F.col("steps")))
    assert sorted(map(tuple, found.collect()), key=as_key) == sorted(expected, key=as_key)
    assert {e[5] == root for e in expected} == {True, False}


def test_manifests_of_no_and_one_document(spark, docs):
    assert manifest.proofs(docs.limit(0), new_workspace(spark, "manifest")).count() == 0
    (only,) = manifest.proofs(docs.where("doc_id = 900"), new_workspace(spark, "manifest")).collect()
    assert only.root == only.subroot == only.leaf == only.altered_leaf and only.steps == []


def test_reports_have_their_columns_and_notice_tampering(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    proofs = queries.manifest_proofs(spark, folder)
    assert proofs.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    capitals = queries.read_table(spark, folder, "documents").select(
        "doc_id", ((F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0) & F.col("text").rlike("[A-Z]")).alias("hit"))
    assert proofs.join(capitals, "doc_id").where("verified = coalesce(hit, false)").count() == 0
    assert queries.secrets(spark, folder).columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
