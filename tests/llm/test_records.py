"""Vectors, web archives and quoted messages against brute-force versions, over rows made up for the tests."""

import hashlib

import numpy as np

from loginrisk.llm import embedding_links, quotations, web_archives
from loginrisk.runtime import run_dir


def test_vectors_link_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "_BLOCK", 8)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + rng.standard_normal(16) * 0.04)], i % 2) for i in range(60)]
    rows += [(60, rows[0][1], 0), (61, rows[0][1], None), (62, None, 0), (63, [0.0] * 16, 0), (64, [float("nan")] * 16, 0),
             (65, [], 0), (66, [None] * 16, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.link_embeddings(vectors).collect()}
    usable = rows[:61]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer([k for *_, k in usable], [k for *_, k in usable])
    group = np.arange(61)
    for _ in range(61):
        group = np.array([group[near[i]].min() for i in range(61)])
    expected = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(61)} | {i: (0, i) for i in range(61, 67)}
    assert found == expected


def test_archives_give_back_every_page(spark):
    long, odd = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 8000, "x" * 1000
    rows = [(1, "http://a.example/\r\nX\n\r\n\r\n", odd), (2, None, odd), (3, "u", None), (4, "u", ""), (5, "u", long), (6, "u", "short"),
            (7, "u", "short"), (8, "u", long), (None, "u", odd), (9, "u", "x" * 999)]
    path = run_dir(spark, "test-archives")
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    pages = web_archives.read_archives(spark, path).collect()
    assert len(pages) == len(rows)
    for page in pages:
        html = odd if page.page is None else dict((i, h) for i, _, h in rows)[int(page.page)] or ""
        assert page.digest == hashlib.sha1(html.encode()).hexdigest()
        assert page.refers_to == {"1": "2", "5": "8"}.get(page.page)
        assert page.payload == (None if page.kind == "revisit" else html.encode())


def test_replies_follow_what_they_quote(spark):
    # An invented exchange; message 6 quotes text that two earlier messages share.
    rows = [(1, "a", "Shall we meet?"), (2, "b", "> shall  we MEET?\nYes, at noon."), (3, "a", "> > Shall we meet?\n> Yes, at noon.\nFine."),
            (4, "c", "Shall we meet?"), (5, "d", "> nobody wrote this\nHello"), (6, "d", "> Shall we meet?\nNo."),
            (7, "e", None), (None, "f", "lost")]
    found = {r.message_id: r for r in quotations.link_quotations(
        spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in found.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, None, 0), 5: (5, None, 0), 6: (4, 4, 1), 7: (7, None, 0),
        None: (None, None, None)}
    assert found[3].text == "Fine." and found[7].text == ""
