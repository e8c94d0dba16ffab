"""Personal data, token alignment and fill-in-the-middle texts, against plain versions.

All texts, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnkit.llm import alignment, bpe, infill, jobs, personal

TEXTS = [None, "", " ", "a", "plain words only", "  two  blanks \n", "x<P>y", "tab\tand\x0bmore ", "l'été 漢字 ½ naïve",
         "mark ▁ and <s> </s> <|endoftext|> <0x41>", "nul \0 and \x1c", "wide" + " " * 3000 + "gap",
         "Mail a.b@c.example.org.uk, x@y, @z.de or q@w.e@r.t", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.0.0.255",
         "card 4111 1111 1111 1111, 4111-1111-1111-1112, +1 (202) 555-0134", "9" * 6000 + ".1.1.1",
         "Call (202) 555-0134 or 303-555-0199.", "the same text", "the same text", "long words " * 9000 + "end é"]
ROWS = [(i if i % 7 else 3, text, "en", "old", 1) for i, text in enumerate(TEXTS)] + [(None, "no id 10.0.0.1", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    # Other columns bear the names of results.
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, output string, row int")


@pytest.fixture(scope="module")
def root(documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{folder}/documents.parquet")
    return folder


def _rows(df):
    return sorted(map(str, map(tuple, df.collect())))


# --- fill in the middle --------------------------------------------------------------

def _moved(doc_id, text):
    text = text or ""
    words = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return doc_id, len(words), "plain", None, None, text
    low, high = sorted((a % (len(words) + 1), b % (len(words) + 1)))
    prefix, middle, suffix = "".join(words[:low]), "".join(words[low:high]), "".join(words[high:])
    if d % 100 < 80:
        return doc_id, len(words), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(words), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [3, infill.BLOCK])
def test_middles_move_and_return(spark, documents, block, monkeypatch):
    rng = np.random.default_rng(5)
    more = [(i, "".join(rng.choice(list("ab é漢 \n"), 40)), "", "", 0) for i in range(100, 400)]
    documents = documents.union(spark.createDataFrame(more, documents.schema))
    want = sorted(str(_moved(i, t)) for i, t, *_ in ROWS + more)
    if block != infill.BLOCK:       # cuts across many blocks, without a worker of its own
        monkeypatch.setattr(infill, "BLOCK", block)
        got = [(i, *infill._rewrite((t or "").encode(), f"42:{'' if i is None else i}", 50, 80)) for i, t, *_ in ROWS + more]
        assert sorted(str((*x[:-1], x[-1].decode())) for x in got) == want
        return
    moved = infill.move_middle(documents)
    assert _rows(moved) == want
    assert {r.form for r in moved.collect()} == {"plain", "psm", "spm"}
    restored = moved.select("doc_id", infill.restored_text(F.col("output"), F.col("form")))
    assert _rows(restored) == sorted(str((i, t or "")) for i, t, *_ in ROWS + more)
    assert infill.move_middle(documents.filter("false")).count() == 0


# --- token alignment -----------------------------------------------------------------

def _plain_alignment(text, byte_level, pieces):
    """Groups and links of one text by comparing the byte ranges of all its tokens."""
    if not text:
        return [], [], ([], [])
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in visible} | {chr(256 + n): c for n, c in enumerate(sorted(set(range(256)) - set(visible)))}
    a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return [], [], ([], [])
    ends = [np.cumsum([len(x) for x in side]) for side in (a_bytes, b_bytes)]
    starts = [e - [len(x) for x in side] for e, side in zip(ends, (a_bytes, b_bytes))]
    links = []
    for i, (s, e) in enumerate(zip(starts[0], ends[0])):
        first = np.searchsorted(ends[1], s, "right")
        while first < len(b) and starts[1][first] < e:
            links.append((a[i], b[first]))
            first += 1
    cuts, groups, last = sorted(set(ends[0]) & set(ends[1])), [], 0
    for cut in cuts:
        places = [np.searchsorted(end, [last, cut], "right") for end in ends]
        groups.append("|".join(",".join(map(str, side[s:e])) for side, (s, e) in zip((a, b), places)))
        last = cut
    return groups, links, (a, b)


@pytest.mark.parametrize("common", [2, alignment.COMMON_PAIRS])
def test_aligned_tokens(spark, root, common, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [(i, *_plain_alignment(t, byte_level, pieces)) for i, t, *_ in ROWS]
    counts = Counter(link for _, _, links, _ in plain for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = [(i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, groups, links, (a, b) in plain]
    assert sum(n > 0 for _, n, *_ in want) > 12
    assert _rows(jobs.align_tokenizers(spark, root)) == sorted(map(str, want))


def test_nothing_to_align(spark, documents, tmp_path):
    documents.filter("doc_id = 7 or text = ''").write.parquet(f"{tmp_path}/documents.parquet")
    assert all(r.n_a == r.n_links == r.count_sum == 0 for r in jobs.align_tokenizers(spark, str(tmp_path)).collect())
    documents.filter("false").write.mode("overwrite").parquet(f"{tmp_path}/none/documents.parquet")
    for job in (jobs.align_tokenizers, jobs.move_middles, jobs.find_personal_data):
        assert job(spark, f"{tmp_path}/none").count() == 0


# --- personal data -------------------------------------------------------------------

def _plain_spans(text):
    found = []
    def digits(x):
        return re.sub("[^0-9]", "", x)
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    for order, (kind, pattern, fits) in enumerate((
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             lambda x: all(len(p) < 9 and int(p) <= 255 for p in x.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15))):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if fits(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def model(spark):
    return personal.learn_personal_data(spark.createDataFrame(personal.EXAMPLES + [(None,)], "text string"))


def test_patterns_find_what_plain_search_finds(spark, documents, model):
    rng = np.random.default_rng(6)
    more = [(i, "".join(rng.choice(list("aB19.@-+( )"), 60)), "", "", 0) for i in range(100, 1100)]
    rows = personal.find_personal_data(documents.union(spark.createDataFrame(more, documents.schema)), model).collect()
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.by_pattern]) for r in rows]
    want = [(i, _plain_spans(t)) for i, t, *_ in ROWS + more]
    assert sum(len(spans) for _, spans in want) > 100
    assert sorted(map(str, got)) == sorted(map(str, want))
    for r in rows:
        sure = [s for s in r.spans if s.by_pattern]
        assert all(s.end <= t.start or s.start >= t.end for s in r.spans if not s.by_pattern for t in sure)


def test_digests_of_personal_data(spark, root):
    got = {(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256)
           for r in jobs.find_personal_data(spark, root).collect()}
    assert got == {(i, *(Counter(k for k, _, _ in _plain_spans(t))[k] for k in personal.KINDS),
                    sha256(",".join(f"{k}:{s}:{e}" for k, s, e in _plain_spans(t)).encode()).hexdigest())
                   for i, t, *_ in ROWS}


# Sentences that are not among the examples learned from.
@pytest.mark.parametrize("text", [
    "You reach Bob on <phone>(212) 555-0101</phone> or <phone>212-555-0102</phone> today.",
    "Visa <card>4012.8888.8888.1881</card> was used", "please try <phone>505.555.0177</phone> now",
    "write to <email>bob@intranet</email> soon", "Ruf an: <phone>(030) 5550-5678</phone>, Zimmer 5",
    "born 12.05.1978, 3 kids", "see 10.1000/182 and 2019-2021", "at 08:00 10 20 30 40 50", "pi is 3.14159265358979",
    "12345678901234567 and 0000 1111 2222", "1990-1991 1992-1993 1994", "nothing of interest (really) here!"])
def test_shapes_find_other_spellings(model, text):
    plain = personal.MARK.sub("", text)
    found = [(personal.KINDS[k], plain[s:e]) for s, k, e in model.spans(plain)]
    assert found == re.findall(r"<(\w+)>(.*?)</", text)


def test_labelling_equals_viterbi_over_all_words(model):
    rng = np.random.default_rng(7)
    text = " ".join(rng.choice(["word", "(202)", "555-0134", "x@y", "10.0.0.1", "4111", "+", "Big", "12"], 3000))
    words = personal.shaped_words(text)
    score, steps = model.scores(words.features), []
    last = model.transitions[0] + score[0]
    for s in score[1:]:
        paths = last[:, None] + model.transitions
        steps.append(paths.argmax(0))
        last = paths.max(0) + s
    labels = [int((last + model.transitions[:, 0]).argmax())]
    for step in reversed(steps):
        labels.append(int(step[labels[-1]]))
    assert model.label(words).tolist() == labels[::-1]
    assert len(set(labels)) > 3


def test_long_texts_are_labelled_in_pieces(model, monkeypatch):
    text = "and so on, " * 40 + "call 212-555-0102 or " + "more words here " * 60 + "and 303-555-0199 too"
    whole = personal._find([text, "x@y z", ""], model)
    monkeypatch.setattr(personal, "PIECE", 50)
    monkeypatch.setattr(personal, "MARGIN", 60)
    assert personal._find([text, "x@y z", ""], model) == whole
    assert [len(x) for x in whole] == [2, 0, 0]
