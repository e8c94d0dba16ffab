"""Corpus operators on pages, vectors and conversations, on small rows made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np

from churnkit.llm import chat, url_rules, vectors, warc


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("a.org", "/x/y", "block"),
         ("", "/", "block"), ("b.org", None, "block")], "host string, path string, verdict string")
    cases = {"http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"),
             "http://www.a.org/x/yz#f": ("www.a.org", "/x/yz", "a.org/x/y", "block"),
             "http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"),
             "http://a.org:80/x/": ("a.org:80", "/x/", None, "allow"), "a.org/x/": ("", "", None, "allow"),
             "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = [(i, url, "clash") for i, url in enumerate([*cases, *cases])]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.apply_url_rules(spark, pages, rules).collect()}
    assert got == {i: cases[url] for i, url, _ in rows}
    assert url_rules.apply_url_rules(spark, pages.filter("false"), rules).count() == 0
    assert {r.rule for r in url_rules.apply_url_rules(spark, pages, rules.filter("false")).collect()} == {None}


def test_archives_round_trip(spark):
    long = "x é" * 500
    rows = [(1, None, None), (2, "http://a b/\r\nX: y", ""), (3, "u", long), (4, "u", long), (-9007199254740993, "u", long),
            (5, "u", long + "1"), (6, "u", "short"), (7, "u", "short"), (7, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(spark, pages, warc.new_folder(spark))
    got = warc.read_archives(files).collect()
    want = [(i, "revisit" if i in (3, -9007199254740993) else "response",
             4 if i in (3, -9007199254740993) else None, len((h or "").encode()),
             hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in rows]
    assert sorted(map(str, want)) == sorted(
        str((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)) for r in got)
    empty = warc.write_archives(spark, pages.filter("false"), warc.new_folder(spark))
    assert warc.read_archives(empty).count() == 0


def test_every_payload_of_a_repeated_id_is_stored(spark, tmp_path):
    # Pages made up for the test: id 1 has two payloads, one of which id 2 has too.
    rows = [(1, "http://a.example/", "x" * 2000), (1, "http://a.example/", "y" * 2000),
            (2, "http://b.example/", "x" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_archives(warc.write_archives(spark, pages, str(tmp_path / "warc"))).collect()
    stored = {(r.page_id, bytes(r.payload[:1])) for r in read if r.record_type == "response"}
    assert len(read) == 3 and stored == {(1, b"y"), (2, b"x")}


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)      # so that full directions are split
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 32))
    x[50:200] = x[0] + 0.15 * rng.normal(size=(150, 32))
    rows = [(i, [float(c) for c in v], i % 7 and 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1),
           (904, rows[0][1], None), (905, rows[1][1][:5], 1), (906, [], 1), (907, [1e300 * c for c in rows[1][1]], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark, table).collect()}
    x, label = np.vstack([x, x[1]]), np.array([r[2] for r in rows] + [1])
    ids = np.array([r[0] for r in rows] + [907])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in ids] == near.sum(1).tolist() and near.sum() > 1000
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 907))
    assert all(got[a].component_id == got[b].component_id for a, b in zip(ids[np.nonzero(near)[0]], ids[np.nonzero(near)[1]]))
    assert vectors.near_duplicate_vectors(spark, table.filter("false")).count() == 0


def test_reply_trees(spark):
    mark = r"\### user </turn> ####" + "\n"
    rows = [(1, 1, None, "user", mark, 1.0), (1, 2, 1, "assistant", mark, 2.0), (1, 3, 1, "assistant", "better", 5.0),
            (1, 4, 2, "user", "d", None), (1, 5, 99, "user", "stray", -1.0), (2, 1, 2, "a", "circle", 1.0),
            (2, 2, 1, "a", "circle", 1.0), (3, 1, None, "odd\nrole\\", None, None)]
    rows += [(4, i, i - 1 or None, "user", str(i), 0.0) for i in range(1, 40)]
    messages = spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    read = chat.read_formatted(chat.format_branches(spark, messages, 2)).collect()
    got = {(r.tree_id, r.leaf_id): ([tuple(t) for t in r.turns], r.loss_text) for r in read}
    assert got == {(1, 3): ([("user", mark), ("assistant", "better")], "better"),
                   (1, 4): ([("user", mark), ("assistant", mark), ("user", "d")], mark),
                   (3, 1): ([("odd\nrole\\", "")], ""), (4, 39): ([("user", str(i)) for i in range(1, 40)], "")}
    assert chat.format_branches(spark, messages.filter("false")).count() == 0
