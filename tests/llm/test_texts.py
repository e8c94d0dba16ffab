"""Corpus operators on documents, against plain versions on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from churnkit.llm import bpe, exact, language, packing, quality, simhash
from churnkit.llm.common import keep_documents
from churnkit.llm.fuse_filter import build_filter, may_contain

LONG = "alpha beta gamma " * 3000
# Nulls, blanks, repeated rows and texts, one id with two texts, marks of other languages, a long text.
ROWS = [(1, "One  two three", "a"), (2, "One two\tthree", "a"), (3, None, None), (4, "", "b"), (5, " \n", "b"),
        (6, "it's <|endoftext|> l'été 漢字 \x1c ½", "b"), (7, LONG, "a"), (8, LONG + "delta", "a"),
        (2, "One two\tthree", "a"), (9, "same id", "c"), (9, "other text", "c"), (None, "no id", "c"),
        (10, "wide" + " " * 3000 + "gap", "a")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, source, "en", "old", True) for i, text, source in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score string, kept boolean")


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(spark, documents, weak):
    # A digest of one digit makes most texts collide; the byte checks must tell them apart.
    digest = (lambda t: exact.sha256_hex(t).substr(1, 1)) if weak else exact.sha256_hex
    got = exact.deduplicate(spark, documents, digest=digest).collect()
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(_plain(text), []).append(i)
    want = [(i, min((x for x in groups[_plain(t)] if x), default=None), len(groups[_plain(t)]),
             hashlib.sha256(_plain(t).encode()).hexdigest()) for i, t, _ in ROWS]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert exact.deduplicate(spark, documents.filter("false")).count() == 0


def test_filter_finds_every_stored_key():
    keys = np.random.default_rng(3).integers(-2**63, 2**63 - 1, 30_000)
    for n in (0, 1, 2, 7, 30_000):
        assert may_contain(build_filter(keys[:n]), keys[:n]).all()
    assert may_contain(build_filter(keys), keys + 1).mean() < 0.01


def test_gray_index_finds_all_near_patterns():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 800).astype(np.uint64)
    prints = np.unique(np.concatenate([base, base[:300] ^ np.uint64(5), base[:200] ^ np.uint64(1 << 50)]))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    index = simhash.GrayIndex(prints, np.full(len(prints), ~np.uint64(0)))
    found = {pair for q, leaf in index.search(prints, 2) for pair in zip(q.tolist(), leaf.tolist())}
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    assert found == set(zip(near[0].tolist(), near[1].tolist()))


def test_near_copies(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "RANGE_ROWS", 3)
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(spark, documents).collect()}

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    assert set(got) == {(i, f"{plain(t):016x}") for i, t, _ in ROWS}
    assert got[3, "0" * 16] == got[4, "0" * 16] == got[5, "0" * 16] == 3
    assert len({c for (i, _), c in got.items() if i in (7, 8)}) == 1
    assert simhash.near_duplicates(spark, documents.filter("false")).count() == 0


def test_tokens_equal_those_of_tiktoken(spark, documents):
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=bpe.WORDS, special_tokens={},
                                  mergeable_ranks={t: i for i, t in vocabulary.tokens.items()})
    encoded = bpe.encode_texts(documents, vocabulary)
    rows = bpe.decode_ids(encoded, vocabulary).collect()
    want = [(reference.encode_ordinary(t or ""), (t or "").encode()) for _, t, _ in ROWS]
    assert sorted((r.ids, bytes(r.decoded)) for r in rows) == sorted(want)
    digests = {(r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.round_trip_digests(encoded, vocabulary).collect()}
    assert digests == {(len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                        hashlib.sha256(text).hexdigest()) for ids, text in want}


def test_packing_places_every_token_once(spark, documents):
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.read_vocabulary(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for shares in (None, {"b": 0.5}):
        pieces = packing.pack(spark, documents, vocabulary, 128, shares).collect()
        places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
        ends = np.cumsum([p[2] for p in places])
        assert [s * 128 + o for s, o, _ in places] == [0, *ends[:-1]]
        texts = {i: t for i, t, _ in ROWS if i in (1, 6, 7, 8, 10)}
        for i, text in texts.items():
            own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
            ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
            assert b"".join(x for _, x in own) == ids and zlib.crc32(ids)
    assert packing.pack(spark, documents.filter("false"), vocabulary).count() == 0


@pytest.mark.parametrize("shares", [None, {"hot": 0.2, "s3": 0.0005}])
def test_every_sequence_has_the_wanted_proportions(spark, shares):
    # Words made up for the test: one source has a third of all tokens, 19 others share the rest.
    sources = ["hot"] * 190 + [f"s{i}" for i in range(19) for _ in range(20)]
    documents = spark.createDataFrame([(i, "red fox " * 60, s) for i, s in enumerate(sources)],
                                      "doc_id long, text string, source string").repartition(5)
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    counts = {}
    for p in packing.pack(spark, documents, vocabulary, 1024, shares).collect():
        counts.setdefault(p.sequence_id, dict.fromkeys(sources, 0))[sources[p.doc_id]] += p.length
    sizes = {s: sum(c[s] for c in counts.values()) for s in counts[0]}
    named = shares or {}
    free = sum(n for s, n in sizes.items() if s not in named)
    want = {s: named.get(s, (1 - sum(named.values())) * n / free) for s, n in sizes.items()}
    for number in range(len(counts) // 2):      # all sources still have tokens there
        assert sum(counts[number].values()) == 1024
        assert all(abs(counts[number][s] - 1024 * want[s]) < 2 for s in want)


def test_small_sources_are_spread_over_the_stream(spark, monkeypatch):
    # Words made up for the test: more sources than queues, and more named ones too.
    monkeypatch.setattr(packing, "MOST_QUEUES", 3)
    monkeypatch.setattr(packing, "BUCKET_TOKENS", 5000)
    names = ["big"] * 60 + [f"s{i}" for i in range(8) for _ in range(12)] + [f"t{i}" for i in range(40)]
    documents = spark.createDataFrame([(i, f"red fox {i} " * 150, s) for i, s in enumerate(names)],
                                      "doc_id long, text string, source string").repartition(3)
    vocabulary = bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = {r.doc_id: bytes(r.ids) for r in packing.tokenise(documents, vocabulary).collect()}
    for shares in (None, {f"s{i}": 0.05 + i / 100 for i in range(4)}):
        pieces = sorted(packing.pack(spark, documents, vocabulary, 1024, shares).collect(),
                        key=lambda p: (p.sequence_id, p.offset))
        ends = np.cumsum([p.length for p in pieces])
        assert [p.sequence_id * 1024 + p.offset for p in pieces] == [0, *ends[:-1]]
        read = {}
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.doc_tokens == len(ids[p.doc_id]) // 4 and p.start == len(read.get(p.doc_id, b"")) // 4
            read[p.doc_id] = read.get(p.doc_id, b"") + bytes(p.ids)
        assert read == ids
        held = {s: [] for s in names}
        for p in pieces:
            held[names[p.doc_id]] += [p.sequence_id] * p.length
        if shares:
            first = [p for p in pieces if p.sequence_id < 10]
            for s, share in shares.items():
                assert abs(sum(p.length for p in first if names[p.doc_id] == s) - 10240 * share) < 20
        else:       # every quarter of the stream has about a quarter of each source
            for i in range(8):
                quarters = np.bincount(np.array(held[f"s{i}"]) * 4 // (pieces[-1].sequence_id + 1), minlength=4)
                assert quarters.min() > 0.15 * quarters.sum() and quarters.max() < 0.35 * quarters.sum()


def test_forward_backward_over_blocks():
    rng = np.random.default_rng(5)
    lengths, pair = np.array([0, 130, 1, 64, 65]), rng.random((3, 3)) + 0.1
    scores, begin = rng.random((lengths.sum(), 3)) + 0.01, 0
    got = language.word_chances(scores, lengths, pair)
    for n in lengths:
        part, ahead, behind, forward = scores[begin:begin + n], np.ones(3), np.ones(3), []
        for row in part:
            ahead = ahead @ pair * row
            ahead /= ahead.sum()
            forward.append(ahead)
        for t in range(n - 1, -1, -1):
            want = forward[t] * behind
            np.testing.assert_allclose(got[begin + t], want / want.sum(), rtol=1e-9)
            behind = pair @ (part[t] * behind)
            behind /= behind.sum()
        begin += n


def test_held_out_languages_and_quality(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(f"{root}/documents.parquet")
    train, held = rows.filter("crc32(cast(doc_id as string)) % 5 <> 0"), rows.filter("crc32(cast(doc_id as string)) % 5 = 0")
    named = language.identify_languages(held, language.learn_language(train)).collect()
    assert np.mean([r.lang == r.lang_pred for r in named]) > 0.97
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = quality.score_quality(held, quality.learn_quality(train, labels)).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.93


def test_classifiers_on_odd_rows(spark, documents):
    nothing = documents.filter("false")
    unknown = language.identify_languages(documents, language.learn_language(nothing)).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)} and len(unknown) == len(ROWS)
    named = language.identify_languages(documents, language.learn_language(documents), ["doc_id"]).collect()
    assert {r.doc_id for r in named if r.lang_pred == "und"} == {3, 4, 5}
    labels = spark.createDataFrame([(1, 1), (7, 0), (99, 1), (None, 1), (4, None)], "doc_id long, quality int")
    scored = quality.score_quality(documents, quality.learn_quality(documents, labels)).collect()
    assert len(scored) == len(ROWS) and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in quality.score_quality(documents, quality.learn_quality(documents, nothing.selectExpr(
        "doc_id", "1 as quality"))).collect()} == {1.0}


def test_kept_documents_lose_repeated_rows(spark, documents):
    kept = keep_documents(documents, documents.select("doc_id"))
    assert kept.columns == documents.columns and kept.count() == len(set(r[:2] for r in ROWS))


def test_quality_depends_on_words_too():
    # Good and bad texts differ only in which of two equally long words they prefer.
    rng = np.random.default_rng(13)
    rows = [(" ".join(rng.choice(["river", "stone", "cloud", pick], 60)), label)
            for label, pick in ((1, "honey"), (0, "grime")) for _ in range(120)]
    texts, labels = [t.encode() for t, _ in rows], [label for _, label in rows]
    model = quality.fit_quality(texts[::2], labels[::2])
    assert ((model.score(texts[1::2]) >= 0.5) == np.array(labels[1::2])).mean() > 0.95


def test_quality_votes_equal_a_plain_count():
    rng = np.random.default_rng(14)
    texts = [" ".join(rng.choice(["ab", "Cde!", "12", "f;g", "hello"], 30)).encode() for _ in range(80)]
    labels = rng.integers(0, 2, 80).tolist()
    model = quality.fit_quality(texts[:60], labels[:60])
    vectors = model.embed(texts)
    for i in range(60, 80):
        near = sorted(((float(vectors[i] @ v), label) for v, label in zip(vectors[:60], labels)), reverse=True)[:quality.NEIGHBOURS]
        votes = [(max(c, 1e-6) ** quality.SHARPNESS, label) for c, label in near]
        want = sum(w * label for w, label in votes) / sum(w for w, _ in votes)
        assert abs(model.score([texts[i]])[0] - want) < 1e-4
