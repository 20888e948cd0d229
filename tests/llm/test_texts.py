"""Operators on texts against brute-force versions, over small rows made up for the tests."""

import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loginrisk.llm import byte_bpe, packing, personal_data, simhash, sketches, token_counts, toxicity
from loginrisk.llm.tokenizers import read_tokenizer
from loginrisk.runtime import run_dir

TEXTS = ["", None, "one", "one two", "The cat  sat.\n\n It's  5 o'clock  ", "x" * 5000, "word " * 3000,
         "  \n \t ", "naïve 中文文本 without spaces" * 200, "The cat  sat.\n\n It's  5 o'clock  ", "a <|endoftext|> b",
         " lead and trail ", "don't won't we'll I've " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns bear names that the operators use themselves.
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, bits string, part long").repartition(3)


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_by_halves_equals_one_go_and_decodes_back(docs):
    tokenizer = read_tokenizer("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, tokenizer, leaf=7), tokenizer).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == tokenizer.load().ids(text).tolist()
        assert row.decoded == text.encode()


def test_counts_come_from_the_cache_once_known(spark, docs, library):
    tokenizer, cache = read_tokenizer("byte_bpe_50k.json"), run_dir(spark, "test-counts")
    for _ in range(2):
        for row in token_counts.count_tokens(docs, tokenizer, cache).collect():
            text = TEXTS[row.doc_id] or ""
            assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
            assert row.n_bytes == len(text.encode())
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_sequences_hold_every_token_once(docs, library):
    by_sequence, by_doc = {}, {}
    for row in packing.pack(docs.filter("doc_id != 2"), read_tokenizer("byte_bpe_50k.json"), length=64).collect():
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
        by_doc.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
    for doc, pieces in by_doc.items():
        assert sum((ids for _, ids in sorted(pieces)), []) == [
            *library.encode(TEXTS[doc] or "", add_special_tokens=False).ids, 1]
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence, pieces in by_sequence.items():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)]).tolist()]
        assert [at for at, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] == 64 or sequence == len(by_sequence) - 1


def _simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_fingerprints_link_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK", 4)  # so that busy shards are cut into several tiles
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 2**63, 12)]
    numbers = {b ^ sum(1 << int(i) for i in rng.choice(64, k, replace=False)) for b in base for k in (0, 1, 2, 3, 5, 8)}
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in numbers]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "bits long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    group, before = {x: x for (x,) in signed}, None
    while group != before:
        before = dict(group)
        for (x,) in signed:
            for (y,) in signed:
                if ((x ^ y) & (1 << 64) - 1).bit_count() <= 3:
                    group[x] = group[y] = min(group[x], group[y])
    assert {x: found.get(x, x) for x in group} == group


def test_fingerprints_follow_their_definition(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.bits & (1 << 64) - 1 == _simhash(TEXTS[row.doc_id] or "")
    component = {r.doc_id: r.component_id for r in rows}
    assert component[9] == 4 and component[1] == component[7] == 0


@pytest.mark.parametrize("ids", [[3, 1, 2], [3, None, 1], [None, None], [5], []])
def test_rows_without_an_id_stand_before_all_others(spark, ids):
    rows = sorted(((i, f"t{n}") for n, i in enumerate(ids)), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    found = sketches.with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "doc_id", ["text"]).collect()
    assert {r.text: r.next.text for r in found} == {text: rows[(n + 1) % len(rows)][1] for n, (_, text) in enumerate(rows)}


def test_sketches_estimate_and_wrap_around(docs):
    words = sketches.word_hashes(F.col("text"))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
            .withColumn("words", words).select("doc_id", "text", sketches.sketch(F.col("words")).alias("s")))
    following = sketches.with_next(rows, "doc_id", ["text", "s"]).collect()
    assert {r.doc_id: r.next.text for r in following} == {
        i: TEXTS[(i + 1) % len(TEXTS)] or "" for i in range(len(TEXTS))}
    a, b = (F.array(*map(F.lit, x)).cast("array<bigint>") for x in ([1, 2, 3, 4], [3, 4, 5]))
    got = rows.limit(1).select(sketches.resemblance(a, b), sketches.containment(a, b), sketches.distinct_shingles(a)).first()
    assert tuple(got) == pytest.approx((0.4, 0.5, 4.0))


def test_personal_data_by_form_and_by_context(spark):
    # Invented numbers and addresses.
    rows = [(i, f"please call phone number +1 555 010 {1000 + i} today") for i in range(5)]
    rows += [(10, "please call phone number 555-010-2222 now"), (11, None), (12, ""), (13, "1 2" * 40000),
             (14, "a@b.c_x@d.ee, 999.1.1.1 10.0.0.1 4111 1111 1111 1111 4111 1111 1111 1112 +12 34")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find(docs).collect()}
    assert found[0] == [("phone", 25, 40)]
    assert found[10] == [("phone", 25, 37)]
    assert found[11] == found[12] == found[13] == []
    assert [k for k, _, _ in found[14]] == ["email", "email", "ip"]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[10] == "please call phone number <PHONE> now" and clean[11] is None and clean[12] == ""


def test_personal_data_in_groups_of_digits_and_after_line_starts(spark):
    # Invented numbers.
    rows = [f"my phone number +1 555 010 {1000 + i} today" for i in range(12)]
    rows += [f"Dear all,\nPhone: +1 555 010 {2000 + i}" for i in range(12)]
    finds = {"my phone number 017 555 7713 today": "017 555 7713", "my phone number (017) 555-7713.": "(017) 555-7713",
             "Phone: 555-010-2222": "555-010-2222", "Hello\nPhone: 555 010 2222, thanks": "555 010 2222", "Phone: (555 010 2222)": "555 010 2222"}
    docs = spark.createDataFrame(list(enumerate([*rows, *finds, "12 " * 40000, "12 " * 40000 + "x"])), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find(docs).collect()}
    for i, (text, value) in enumerate(finds.items(), len(rows)):
        assert [(s.kind, text[s.start:s.end]) for s in found[i]] == [("phone", value)]
    assert found[len(rows) + 5] == found[len(rows) + 6] == []


def test_long_words_neither_hide_a_context_nor_an_address(spark):
    # Invented numbers and addresses.
    word = "telefon" * 40
    rows = [f"ring {word} number +1 555 010 {1000 + i} today" for i in range(6)] + [f"write to me x{i}@mail.example now" for i in range(14)]
    finds = {f"ring {word} number 555-010-2222 today": "555-010-2222", f"write to me {'a1' * 90}@localhost now": "a1" * 90 + "@localhost",
             "write to me b@c, now": "b@c"}
    texts = [*rows, *finds, "ring 1" + "." * 90000 + "1 " + "(" * 90000 + "1", "@" * 90000]
    found = {r.doc_id: r.spans for r in personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, (text, value) in enumerate(finds.items(), len(rows)):
        assert [text[s.start:s.end] for s in found[i]] == [value]
    assert found[len(texts) - 2] == found[len(texts) - 1] == []


def test_fixed_forms_are_found_as_by_plain_search(spark):
    # Invented numbers and addresses.
    rng = np.random.default_rng(5)
    parts = ["a.b@c.de", "x@y", "@", "10.0.0.1", "1.2.3.400", ".", "+1 555 010 2222", "+", "4111 1111 1111 1111", "4111-1111-1111-1112", "7", " ", "\n", "é", "(", ")", "-"]
    texts = ["".join(rng.choice(parts, 12)) for _ in range(300)]

    def luhn(value):
        digits = [int(c) for c in reversed(re.sub("[^0-9]", "", value))]
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15)}
    for row in personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert [(s.kind, s.start, s.end) for s in row.fixed] == [
            (kind, m.start(), m.end()) for kind, (form, valid) in forms.items() for m in re.finditer(form, texts[row.doc_id]) if valid(m.group())]


def test_chance_contexts_teach_no_personal_data(spark):
    # Invented numbers: three valid cards among six that fail the check sum, and a pair that mostly precedes words.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881"]
    rows = [f"he saw grey stones {x} there" for x in [*cards, *(f"411111111111{i}112" for i in range(1000, 1006))]]
    rows += [f"we met at noon +1 555 010 {1000 + i} again" for i in range(5)] + ["we met at noon 555-010-2222 again"]
    rows += [f"we met at noon {word} again" for word in ("once", "twice", "there", "gladly")]
    found = {r.doc_id: r for r in personal_data.find(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert [len(found[i].fixed) for i in range(len(rows))] == [1] * 3 + [0] * 6 + [1] * 5 + [0] * 5
    assert all(r.spans == r.fixed for r in found.values())


def test_toxicity_learns_sentences_from_document_labels(spark):
    # Invented words stand for insults.
    rng, rows, labels = np.random.default_rng(0), [], []
    for i in range(400):
        words = [f"w{'abcdefghij'[k]}{'abcdefghij'[j]}" for k, j in rng.integers(0, 10, (12, 2))]
        toxic = i % 5 == 0
        sentence = "You are a grumbleworm!" if toxic else "You are a friend!"
        rows.append((i, " ".join(words[:6]) + ". " + sentence + " " + " ".join(words[6:]) + "."))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 4 != 2] + [(0, None), (None, 1)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, known)).collect()}
    assert all((scored[i].score >= 0.3) == (toxic == 1) for i, toxic in labels)
    text = dict(rows)[10]
    assert [text[s.start:s.end].strip() for s in scored[10].offending] == ["You are a grumbleworm!"]
    assert 0 <= scored[900].score == scored[901].score < 0.3
    assert toxicity.train(docs, known.limit(0)).weights == {}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    for result in (byte_bpe.encode_texts(none, tokenizer), packing.pack(none, tokenizer), simhash.near_duplicates(none),
                   token_counts.count_tokens(none, tokenizer, run_dir(spark, "no-counts")), personal_data.find(none),
                   sketches.with_next(none, "doc_id", ["text"])):
        assert result.count() == 0
