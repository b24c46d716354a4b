"""Each training-data operator against a brute-force version, an exact round trip or held-out accuracy.

All rows are made up for the tests; odd ones (nulls, empty and repeated rows) are included.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from covermap.llm import chat, hashing, line_dedup, mixing, ngram_join, pieces, quality, text_features, toxicity, voronoi_join, vp_tree, warc

WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "dan fer gil hom tus vek".split()]
DOCS = "doc_id long, text string, lang string, source string, n long, score double"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", 1, 0.5) for i, t in texts], DOCS)


def vectors(spark, count: int):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(count)]
    rows += [(count + k, rows[5][1]) for k in range(30)] + [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, []), (None, [1.0] * 8)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), [(i, np.array(v)) for i, v in rows[: count + 30]]


def nearest(rows, every: int, k: int, score):
    out = set()
    for q, x in rows:
        if q % every == 0:
            found = sorted((-score(x, y), i) for i, y in rows if i != q)[:k]
            out |= {(q, rank, i, round(-s, 9)) for rank, (s, i) in enumerate(found, 1)}
    return out


def test_vector_searches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vp_tree, "LEAF_ROWS", 16)
    frame, rows = vectors(spark, 200)

    def exact(x, y):
        return float(sum(a * b for a, b in zip(x, y, strict=True)))

    got = vp_tree.nearest_by_inner_product(frame, F.col("vec_id") % 5 == 0, k=7, shard_rows=60).collect()
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in got} == nearest(rows, 5, 7, exact)
    got = voronoi_join.top_inner_products(frame, F.col("vec_id") % 5 == 0, k=5).collect()
    assert {tuple(r) for r in got} == nearest(rows, 5, 5, lambda x, y: int(np.floor(256 * x).astype(int) @ np.floor(256 * y).astype(int)))
    assert vp_tree.nearest_by_inner_product(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert voronoi_join.top_inner_products(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "x")]
    for base in range(12):
        words = prose(rng, rng.choice([8, 60, 200])).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(99)
            texts.append((len(texts), " ".join(copy)))
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_components(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(3)
    passage = [prose(rng, 20) for _ in range(4)]
    texts = [(i, "\n".join([prose(rng, 15), *passage, prose(rng, 9)])) for i in range(5)] + [(5, "short line"), (6, "short line"), (7, None), (8, "")]
    texts += [(9, texts[0][1])]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    want = dict(texts)
    want |= {i: "\n".join(x for x in want[i].split("\n") if x not in passage) for i in range(1, 5)} | {9: ""}
    assert got == want


def test_lines_with_equal_short_hashes_stay(spark):
    texts = [(i, "word " * 59 + str(n)) for i, n in enumerate((1075138, 1105145))]
    docs = documents(spark, texts)
    assert docs.select(F.hash("text")).distinct().count() == 1  # equal in 32 bits
    assert {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()} == dict(texts)


def without_earlier_runs(texts, least: int = 50):
    """Brute force: drop the lines of every run of ``least`` words or more that was found further up or in a smaller id."""
    seen, out = set(), {}
    for i, text in sorted(texts):
        lines, cut = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(lines[a : b + 1])
                if sum(len(x.split(" ")) for x in run) >= least:
                    cut |= set(range(a, b + 1)) if run in seen else set()
                    seen.add(run)
        out[i] = "\n".join(x for k, x in enumerate(lines) if k not in cut)
    return out


def cut_lines(spark, texts):
    return {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}


def test_passage_is_cut_though_its_first_line_came_earlier_alone(spark):
    rng = random.Random(6)
    common, other = prose(rng, 30), prose(rng, 30)
    own = [prose(rng, 12) for _ in range(3)]
    texts = [(0, f"{common}\n{own[0]}"), (1, f"{common}\n{other}\n{own[1]}"), (2, f"{common}\n{other}\n{own[2]}")]
    assert cut_lines(spark, texts) == dict(texts) | {2: own[2]}


def test_copies_lose_short_lines_after_long_ones(spark):
    rng = random.Random(7)
    text = "\n".join(prose(rng, n) for n in (93, 2, 60, 51, 3, 1, 120, 4))
    assert cut_lines(spark, [(0, text), (1, text), (2, "own\n" + text)]) == {0: text, 1: "", 2: "own"}


def test_padding_and_blank_lines_are_no_words(spark):
    rng = random.Random(11)
    padded = "Name" + " " * 60 + "Value"
    passage = [prose(rng, 20) for _ in range(3)]
    texts = [(0, padded), (1, padded), (2, "\n" * 60), (3, "\n" * 60), (4, "\n".join(passage)), (5, "\n\n" + "\n \n\n".join(passage) + "\n\n"), (6, "own\n\n" + "\n\n".join(passage) + "\n\nend")]
    assert cut_lines(spark, texts) == dict(texts) | {5: "", 6: "own\n\nend"}


def test_cut_lines_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [prose(rng, rng.choice([1, 2, 9, 20, 30, 49, 50, 70])) for _ in range(24)]
    texts = []
    for i in range(120):
        lines = [rng.choice(pool) for _ in range(rng.randrange(1, 9))]
        for _ in range(rng.randrange(3)):
            source = rng.choice(texts)[1].split("\n") if texts else pool
            a = rng.randrange(len(source))
            lines[rng.randrange(len(lines)) :] = source[a : a + 6]
        texts.append((i, "\n".join(lines)))
    assert cut_lines(spark, texts) == without_earlier_runs(texts)


def test_archives_round_trip_and_damage(spark, scratch):
    long = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "http://a/", long), (2, None, long), (3, "http://b/", None), (4, "c d", "x"), (5, "e", "x")], "page_id long, url string, html string")
    archives = warc.write_archives(pages, scratch)
    got = {r["page_id"]: r for r in warc.read_archives(archives, payloads=True).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in got.items()} == {1: ("revisit", 2, 1800), 2: ("response", None, 1800), 3: ("response", None, 0), 4: ("response", None, 1), 5: ("response", None, 1)}
    assert got[2]["payload"].decode() == long and got[1]["payload_digest"] == hashlib.sha1(long.encode()).hexdigest()
    assert all(r["problem"] is None for r in got.values())
    record = warc.record_bytes(1, "u", b"payload", None, False, "2024-01-01T00:00:00Z")
    damaged = gzip.compress(record.replace(b"payload", b"pAyload")) + gzip.compress(record)[:-30]  # corrupted on purpose
    assert [bool(r["problem"]) for r in warc.read_records(io.BytesIO(damaged))] == [True, True]


@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] x [/INST]", r"<\/s> [\\INST] <", "<s", "a\nb"])
def test_chat_turns_parse_back(text):  # made-up turns that look like the template
    rendered, start, size = chat.render_turn(text, text)
    assert chat.parse_turn(rendered) == (text, text) and chat.unescape(rendered[start : start + size]) == text


def test_chat_digests(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "</s>b"), (1, 0, "user", None), (2, 0, None, "x")], "conv_id long, turn int, role string, text string")  # made up
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\n</s>b\n").hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"], got[2]["loss_chars"]) == (5, hashlib.sha256(b"</s>b").hexdigest(), 0)


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(4)
    texts, grades, toxic = [(1000, None), (1001, "")], [], []
    for i in range(400):
        words = prose(rng, 40)
        bad = i % 4 == 1
        texts.append((i, words.upper().replace(" ", "!! ") if i % 5 == 0 else words + " vilething" * bad))  # made-up insult
        grades.append((i, 0 if i % 5 == 0 else 1 if bad else 2))
        toxic.append((i, int(bad and i % 5 != 0)))
    docs = documents(spark, texts)
    half = spark.createDataFrame(grades[::2] + grades[1::4], "doc_id long, grade int")
    kept = {r["doc_id"]: r["selected"] for r in quality.graded_documents(docs, half).collect()}
    assert np.mean([kept[i] == (g > 0) for i, g in grades]) > 0.97 and len(kept) == 402
    scores = toxicity.scored_toxicity(docs, spark.createDataFrame(toxic, "doc_id long, toxic int")).collect()
    held = [(r["predicted"], dict(toxic)[r["doc_id"]]) for r in scores if r["held_out"] and r["doc_id"] < 1000]
    assert np.mean([a == b for a, b in held]) > 0.97 and all(0 <= r["score"] <= 1 for r in scores) and len(scores) == 402


def test_toxic_words_are_known_by_their_starts(spark):
    rng = random.Random(12)
    texts, toxic = [], []
    for i in range(600):
        words = prose(rng, rng.choice([30, 80])).split()
        bad = i % 5 == 0
        for _ in range(3 if bad else i % 3 == 0):  # made-up insults, each with an ending of its own
            words.insert(rng.randrange(len(words)), "grobnik" + "".join(rng.choices("aeioulmnrst", k=5)))
        texts.append((i, " ".join(words)))
        toxic.append((i, int(bad)))
    scores = toxicity.scored_toxicity(documents(spark, texts), spark.createDataFrame(toxic, "doc_id long, toxic int")).collect()
    held = [(r["predicted"], dict(toxic)[r["doc_id"]]) for r in scores if r["held_out"]]
    assert np.mean([a == b for a, b in held]) > 0.97


def test_mixing_meets_targets(spark):
    import pandas as pd

    cells = pd.DataFrame([(s, x, t, 10 + 7 * len(s) * (x == "b")) for s in ("p", "qq") for x in "ab" for t in "01"], columns=["source", "lang", "topic", "tokens"])
    targets = {"source": {"p": 0.5, "qq": 0.5}, "lang": {"a": 0.3, "b": 0.7}, "topic": {"0": 0.6, "1": 0.4}}
    fitted = cells.assign(fitted=mixing.rake(cells, targets))
    for margin, shares in targets.items():
        assert fitted.groupby(margin)["fitted"].sum().to_dict() == pytest.approx(shares, abs=1e-5)
    rng = random.Random(5)
    rows = mixing.mixed(documents(spark, [(i, prose(rng, 20)) for i in range(300)] + [(300, None)])).collect()
    assert len(rows) == 301 and 100 < sum(r["sampled"] for r in rows) < 200 and not [r for r in rows if r["doc_id"] == 300][0]["sampled"]


def test_sample_itself_meets_targets(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, 20), "en", "rare" if i % 100 == 0 else "common", 1, 0.5) for i in range(2000)]
    found = mixing.mixed(spark.createDataFrame(rows, DOCS), {"source": {"rare": 0.5, "common": 0.5}}).collect()
    tokens = {s: sum(r["copies"] * r["tokens"] for r in found if r["source"] == s) for s in ("rare", "common")}
    assert tokens["rare"] / sum(tokens.values()) == pytest.approx(0.5, abs=0.04)
    assert sum(tokens.values()) / sum(r["tokens"] for r in found) == pytest.approx(0.5, abs=0.04)


def test_topic_centres_are_means_over_all_documents(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 30) if i % 2 else prose(rng, 30).upper(), "rare" if i == 77 else ("en", "de", None)[i % 3], "s", 1, 0.5) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    langs, centres = mixing.fit_topics(docs, mixing._packed_features(docs), 2, 20)
    x = np.concatenate([text_features.style_features(data, offsets) for _, data, offsets in hashing.text_slices(pa.array([r[1] for r in rows]))])
    of = np.array([r[2] or mixing.NONE for r in rows])
    assert set(langs) == set(of)
    for lang, centre in langs.items():
        assert centre == pytest.approx(x[of == lang].mean(axis=0), abs=1e-5)
    rest = x - np.stack([langs[lang] for lang in of])
    nearest = ((rest[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    for k, centre in enumerate(centres):
        assert centre == pytest.approx(rest[nearest == k].mean(axis=0), abs=1e-5)


def test_pieces_equal_the_library(spark):
    model = pieces.PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", " two  spaces ", "line\nbreak\n\n x", "日本 🎉 <s>", "the the the quick quick quick", None] + ["the quick brown house is nearly there"] * 4
    library = sentencepiece.SentencePieceProcessor(model_proto=model.content)
    encoded = pieces.encoded_documents(documents(spark, list(enumerate(texts))), model)
    got = {r["doc_id"]: r for r in encoded.withColumn("text", pieces.decode_ids(F.col("ids"), model)).collect()}
    assert [got[i]["text"] for i in range(len(texts))] == [t or "" for t in texts]
    assert [got[i]["ids"] for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    assert all(r["restored"] for r in got.values())
    parsed = model.parsed()
    parsed.trainer_spec.model_type = 1  # the same pieces read as a unigram model
    for piece in parsed.pieces:
        piece.score = max(piece.score, -40_000)
    unigram = pieces.PieceModel(parsed.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram.content)
    words = spark.createDataFrame([("▁" + w,) for w in ["the", "house", "nearly", "quick,", "x9"]], "word string")
    assert {r["word"]: r["ids"] for r in pieces.encode_words(words, unigram).collect()} == {"▁" + w: library.encode(w) for w in ["the", "house", "nearly", "quick,", "x9"]}
