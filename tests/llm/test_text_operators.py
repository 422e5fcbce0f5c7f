"""Operators on texts against brute force or the tokenizer libraries. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from threadline.llm import language, mixing, personal_data, pieces, queries, simhash, token_files, toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, toxicity string"
ODD = [(1, None), (2, ""), (3, " "), (4, "x" * 50_000), (5, "Ça va, idiot?  two  spaces "), (5, "a\nb\tc ▁ 漢字 😀"),
       (None, "no id here"), (7, "the same text"), (7, "the same text"), (8, "Don't stop. 1,234 <|endoftext|>")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash") for row in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def key(row):
    return (row[0] is not None, row[0] or 0, *row[1:])


def test_pieces_equal_the_library(docs, empty):
    import sentencepiece

    file = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded)
             for r in pieces.encoded(docs, file, decode=True).collect()]
    expected = [(i, ids, model.decode(ids)) for i, t in ODD
                for ids in [model.encode(t or "", add_bos=True, add_eos=True)]]
    assert sorted(found, key=key) == sorted(expected, key=key)
    decoded = pieces.decoded(pieces.encoded(docs, file), file).collect()
    assert sorted((tuple(r) for r in decoded), key=key) == sorted(((i, d) for i, _, d in expected), key=key)
    assert pieces.encoded(empty, file).count() == 0


def test_backtracking_equals_merging_on_random_words():
    import sentencepiece

    file, draw = tokenizer("piece_bpe_32k.model"), random.Random(5)
    model, vocabulary = sentencepiece.SentencePieceProcessor(model_file=file), pieces.load_vocabulary(file)
    for _ in range(3000):
        word = "".join(draw.choice("abcdeinorstéß漢😀0.") for _ in range(draw.randrange(1, 25)))
        assert np.frombuffer(pieces.word_ids(word, vocabulary), "<u4").tolist() == model.encode(word), word


def test_token_files_give_back_the_ids_in_order(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    full = Tokenizer.from_file(file)
    for name, table, rows in (("docs", docs, ODD), ("empty", empty, [])):
        token_files.tokenized(table, file, 1).write.parquet(f"{scratch}/{name}-tokens")
        tokens = spark.read.parquet(f"{scratch}/{name}-tokens")
        token_files.write(tokens, f"{scratch}/{name}", ids_per_file=2000)
        found = token_files.read(spark, f"{scratch}/{name}").orderBy("start").collect()
        expected = [(i, np.array(full.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
                    for i, t in rows]
        assert sorted(((r.doc_id, bytes(r.ids)) for r in found), key=key) == sorted(expected, key=key)
        assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
        assert [r.doc_id or 0 for r in found] == sorted(r.doc_id or 0 for r in found)


def test_special_tokens_in_a_text_get_their_own_ids(spark):
    table = spark.createDataFrame([(1, "a <|endoftext|>b<|startoftext|>")], "doc_id long, text string")
    row = token_files.tokenized(table, tokenizer("word_bpe_49k.json"), 1).first()
    assert {49406, 49407} <= set(np.frombuffer(row.ids, "<u2").tolist())


def test_seventy_languages_are_told_apart(spark):
    """Every made-up language has letters of its own."""
    rows = [(i, f"{chr(0x4E00 + 9 * i)}{chr(0x4E01 + 9 * i)}{chr(0x4E02 + 9 * i)} " * 5, f"lang{i}") for i in range(70)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identified(table, language.fit(table)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in rows}


def test_packed_numbers_of_every_length():
    for n in range(9):
        values = np.array([0, 255, 256, 65535, 65536, 1 << 24, 2 ** 32 - 1, 7][:n], dtype=np.uint32)
        assert token_files.unpack(*token_files.pack(values), n).tolist() == values.tolist()


def test_masks_cover_every_close_pair():
    masks, draw = simhash.covering_masks(4), random.Random(1)
    for _ in range(5000):
        changed = sum(1 << i for i in draw.sample(range(64), 4))
        assert any(mask & changed == 0 for mask in masks)


def test_simhash_groups_equal_brute_force(spark, empty):
    draw = random.Random(2)
    base = [" ".join(draw.choice("abcdefghij") * 3 for _ in range(300)) for _ in range(5)]
    rows = [(i, re.sub(r"^\w+", str(i % 7), base[i % 5]), "") for i in range(60)]
    rows += [(100, None, ""), (101, "", ""), (102, "one", ""), (102, "one", "")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [(i, simhash.fingerprint(t or "", 4)) for i, t, _ in rows]
    group = {p: i for i, p in reversed(prints)}
    for _ in range(len(group)):
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    expected = [(i, simhash.signed(p), group[p]) for i, p in prints]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert simhash.near_duplicates(empty).count() == 0


def test_large_buckets_keep_their_groups():
    draw = random.Random(3)
    values = np.array([1 << draw.randrange(64) | 1 << draw.randrange(64) | 1 << draw.randrange(64)
                       for _ in range(4000)] + [2 ** 64 - 1], dtype=np.uint64)
    values = np.unique(values)
    links = simhash.links_within(values, 4, simhash.covering_masks(4))
    group = {int(v): int(v) for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in links:
        assert (a ^ b).bit_count() <= 4
        group[top(a)] = top(b)
    near = values[:200]
    for a in near:
        for b in near[np.bitwise_count(near ^ a) <= 4]:
            assert top(int(a)) == top(int(b))


def test_personal_data_in_open_and_disguised_form(docs, empty):
    import pyarrow as pa

    texts = ["a.b@c.org, 10.0.0.1 and 300.1.1.1", "4111 1111 1111 1111 or +1 (555) 010-9999",
             "joe [at] example [dot] com", "plus one five five five zero one zero nine nine nine nine",
             "look at example.com, and dot it", "jоe＠example．com", "", None]
    found = [[(t[a:b], kind, hidden) for a, b, kind, hidden in spans]
             for t, spans in zip(texts, personal_data.all_spans(pa.array(texts)))]
    assert found == [[("a.b@c.org", "email", False), ("10.0.0.1", "ip", False)],
                     [("4111 1111 1111 1111", "card", False), ("+1 (555) 010-9999", "phone", False)],
                     [("joe [at] example [dot] com", "email", True)], [(texts[3], "phone", True)],
                     [], [(texts[5], "email", True)], [], []]
    assert personal_data.masked("to a@b.cd now", [(3, 9, "email", False)]) == "to [EMAIL] now"
    assert personal_data.redacted(docs).count() == len(ODD) and personal_data.found(empty).count() == 0


def test_disguises_that_overlap_open_finds_are_masked_whole():
    import pyarrow as pa

    # Made-up addresses; some letters are Cyrillic.
    texts = ["to jоhn@example.com now", "to john@example.cоm now", "to john@mail.example dot com now",
             "at one nine two dot one six eight dot zero dot one now", "at 10.zero.0.one now", "to john@example.com nоw"]
    spans = personal_data.all_spans(pa.array(texts))
    assert [personal_data.masked(t, s) for t, s in zip(texts, spans)] == [
        "to [EMAIL] now", "to [EMAIL] now", "to [EMAIL] now", "at [IP] now", "at [IP] now", "to [EMAIL] nоw"]
    assert spans[0] == [(3, 19, "email", True), (5, 19, "email", False)] and [s[3] for s in spans[5]] == [False]


def labelled(spark, n=400):
    # Invented words; "grumbo" stands for an insult.
    draw, words = random.Random(4), "bela toru mina soke labi ruto nemi daro".split()
    rows = []
    for i in range(n):
        text = [draw.choice(words) for _ in range(30)] + ["grumbo", "grumbol"] * (i % 4 == 0)
        rows.append((" ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "text string, toxic int")


def test_toxic_words_are_found_through_disguises(spark, docs, empty):
    model = toxicity.fit(labelled(spark))
    texts = ["bela toru mina", "bela grumbo grumbol toru", "bela GRUMB0 grumb0l", "such a g r u m b o grumbol", None, ""]
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    scores = {r.doc_id: r.toxicity for r in toxicity.scored(rows, model).collect()}
    assert [scores[i] >= 0.5 for i in range(6)] == [False, True, True, True, False, False]
    assert toxicity.restore("bela grumb0 g.r.u.m.b.o", model) == "bela grumbo grumbo"
    assert toxicity.scored(docs, toxicity.fit(empty.selectExpr("text", "1 AS toxic"))).count() == len(ODD)


def test_spelling_is_learned_from_texts_without_labels(spark):
    # "vizzik" is an invented word that no labelled text holds.
    texts = spark.createDataFrame([("Vizzik, bela vizzik!",)] * 50 + [(None,), ("",)], "text string")
    model = toxicity.fit(labelled(spark), texts)
    counted = [model["counts"][toxicity.slot(gram)] for gram in ("zik", "  b", "gru")]
    assert counted == [100, 50, 0]
    assert toxicity.restore("v1zz1k", model) == "vizzik" and model["lexicon"].keys() >= {"grum"}


def test_languages_by_their_ngrams(spark, docs, empty):
    # Two invented languages and one document that mixes in a foreign word.
    draw, rows = random.Random(6), []
    for i in range(200):
        syllables = ("ka", "mo", "ti") if i % 2 else ("sch", "ung", "ber")
        rows.append((i, " ".join("".join(draw.choices(syllables, k=3)) for _ in range(20)), "ab"[i % 2]))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id < 100"))
    found = {r.doc_id: r for r in language.identified(table, model).collect()}
    assert all(found[i].lang_pred == lang and 0.9 < found[i].score <= 1 for i, _, lang in rows)
    odd = language.identified(docs, model).collect()
    assert {r.lang_pred for r in odd if r.doc_id in (1, 2, 3)} == {"und"} and len(odd) == len(ODD)
    nothing = language.fit(empty.selectExpr("text", "toxicity AS lang"))
    assert {r.lang_pred for r in language.identified(docs, nothing).collect()} == {"und"}


def test_mixture_meets_its_targets(spark):
    draw, rows = random.Random(7), []
    for i in range(3000):
        source = None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 4}"
        rows.append((i, "w " * draw.randrange(1, 9), source, draw.choice("ab")))
    table = spark.createDataFrame(rows + [(1, None, "hot", "a")], "doc_id long, text string, source string, lang string")
    mixed = mixing.with_probability(table, {"source": F.col("source"), "lang": F.col("lang")},
                                    mixing.token_count(F.col("text")), exponent=0.5)
    found = mixed.withColumn("n", mixing.token_count(F.col("text"))).toPandas()
    assert len(found) == 3001 and found.probability.between(0, 1.000001).all()
    for name in ("source", "lang"):
        own = found.groupby(name, dropna=False).n.sum() ** 0.5
        got = (found.n * found.probability).groupby(found[name], dropna=False).sum()
        assert np.allclose(own / own.sum(), got / got.sum(), atol=1e-5)
    assert mixing.with_probability(table.limit(0), {"source": F.col("source"), "lang": F.col("lang")},
                                   mixing.token_count(F.col("text"))).count() == 0


def test_mixture_brings_a_hot_source_to_its_given_share(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.randrange(1, 9), "src0" if i % 3 == 0 else f"src{1 + i % 20}", draw.choice(["en", "en", "de"]))
            for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    n = mixing.token_count(F.col("text"))
    given = {"source": {"src0": 0.05, "absent": 0.2}, "lang": {"en": 0.5, "de": 0.5}}
    mixed = mixing.with_probability(table, {"source": F.col("source"), "lang": F.col("lang")}, n, targets=given)
    for found, hot in ((mixed, 0.05 / 0.8), (queries.with_mixing_probability(table), 0.05)):
        found = found.withColumn("n", n).toPandas()
        kept = found.n * found.probability
        assert abs(kept[found.source == "src0"].sum() / kept.sum() - hot) < 1e-4
        assert abs(kept[found.lang == "en"].sum() / kept.sum() - 0.5) < 1e-4


def test_one_document_of_each_group_stays(spark):
    # Made-up texts: copies under one id, copies without an id, and an id that a copy and another text share.
    draw = random.Random(9)
    a, b, c, d = (" ".join(draw.choice("abcdefghij") * 3 for _ in range(300)) for _ in range(4))
    rows = [(5, a), (5, a), (5, a), (None, b), (None, b), (1, c), (2, c), (2, d), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=key) == sorted([(5, a), (None, b), (1, c), (2, d)], key=key)
