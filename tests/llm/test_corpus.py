"""The corpus operators against plain Python, on small tables with odd rows."""

import base64
import collections
import hashlib
import json
import os
import re
import time
import urllib.parse
import zlib

import pytest
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id bigint, text string, hash string, row string"


def words(text):
    return WORD.findall((text or "").translate(LETTERS))


def sentence(start, n):
    return " ".join(f"w{i * 7919 % 9973}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    long = sentence(0, 60)
    texts = [
        (1, long), (2, long), (3, long + " more"), (4, long.replace("w7919", "other")), (5, sentence(500, 40)), (6, None),
        (7, ""), (7, ""), (8, "two words"), (9, "Two, WORDS!"), (10, sentence(0, 30)), (None, "no id here at all today"),
        (11, "é ß 日本 12"), (12, sentence(900, 30_000)), (5, "the same id again but another text"), (13, "?!"),
    ]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


def test_similar_texts_are_those_of_a_full_comparison(docs):
    from keyfold.llm.near_duplicates import near_duplicates, without_near_duplicates

    def grams(text):
        w = words(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [(r["doc_id"], grams(r["text"])) for r in docs.collect()]
    links = [sum(i != j and bool(a & b) and len(a & b) / len(a | b) >= 0.8 for j, (_, b) in enumerate(sets))
             for i, (_, a) in enumerate(sets)]
    found = near_duplicates(docs).collect()
    assert sorted(zip([str(i) for i, _ in sets], links)) == sorted((str(r["doc_id"]), r["n_links"]) for r in found)
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert classes[2] == classes[3] == classes[4] == 1 and classes[9] == 8
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert collections.Counter(r["doc_id"] for r in kept.collect()) == {1: 1, 5: 2, 6: 1, 7: 1, 8: 1, 10: 1, 11: 1, 12: 1, 13: 1, None: 1}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    from keyfold.llm import near_duplicates as near

    monkeypatch.setattr(near, "BLOCK_CLASSES", 8)
    rows = spark.createDataFrame([(i, sentence(0, 200) + f" end{i}") for i in range(40)], "doc_id bigint, text string")
    assert {(r["class_id"], r["n_links"]) for r in near.near_duplicates(rows).collect()} == {(0, 39)}


def test_one_row_of_each_text_stays(docs):
    from keyfold.llm.exact_duplicates import exact_duplicates, without_exact_duplicates

    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256((r["text"] or "").encode()).hexdigest()].append(r["doc_id"])
    found = exact_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        ids = groups[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (max(ids, key=lambda i: -1 if i is None else i), len(ids))
    assert sum(r["kept"] for r in found) == len(groups)
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_large_and_small_groups_of_copies(spark):
    from keyfold.llm.exact_duplicates import exact_duplicates

    rows = spark.range(4_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('pair ', id div 2)) as text")
    sizes = collections.Counter(r["text"] for r in rows.collect())
    found = {r["doc_id"]: r["group_size"] for r in exact_duplicates(rows).collect()}
    assert found == {r["doc_id"]: sizes[r["text"]] for r in rows.collect()}


def test_benchmark_passages(spark, docs):
    from keyfold.llm.decontamination import contamination

    items = spark.createDataFrame(
        [(1, sentence(3, 12)), (2, "WORDS"), (3, None), (4, ""), (5, sentence(20_000, 10)), (6, "not there")],
        "item_id int, item_text string").withColumnRenamed("item_text", "text")
    runs = collections.defaultdict(set)
    for r in items.collect():
        w = words(r["text"])
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            runs[tuple(w[i:i + n])].add(str(r["item_id"]))
    expected = []
    for r in docs.collect():
        w, hit, found = words(r["text"]), set(), set()
        for n in {len(k) for k in runs}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in runs:
                    hit.update(range(i, i + n))
                    found |= runs[tuple(w[i:i + n])]
        expected.append((str(r["doc_id"]), len(w), len(hit), sorted(found)))
    for block in (1_000_000, 60):
        got = contamination(docs, items, block_chars=block).select("doc_id", "contamination.*").collect()
        assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(expected)


def test_benchmark_items_stay_out_of_the_plan(spark, monkeypatch):
    from pyspark import cloudpickle

    from keyfold.llm.decontamination import contamination

    sizes, arrow_udf = [], F.arrow_udf

    def measured(kind):
        return lambda function: sizes.append(len(cloudpickle.dumps(function))) or arrow_udf(kind)(function)

    monkeypatch.setattr(F, "arrow_udf", measured)
    rows = spark.createDataFrame([(sentence(0, 60),)], "text string")
    items = spark.createDataFrame([(i, sentence(i * 20, 20)) for i in range(400)], "item_id int, text string")
    found = contamination(rows, items, block_chars=20_000).first()["contamination"]
    assert found["items"] == ["0", "1", "2"] and found["n_hit"] == 60
    assert sum(sizes) < 20_000


def test_each_block_of_items_is_built_once_per_task(spark, monkeypatch):
    import pyarrow as pa

    from keyfold.llm import decontamination as search

    functions, built, arrow_udf, tables = [], [], F.arrow_udf, search._tables
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda function: functions.append(function) or arrow_udf(kind)(function))
    monkeypatch.setattr(search, "_tables", lambda texts, window: built.append(len(texts)) or tables(texts, window))
    items = spark.createDataFrame([(i, sentence(i * 20, 20)) for i in range(50)], "item_id int, text string")
    batches = [pa.array([sentence(k, 300).encode(), None]) for k in range(0, 600, 100)]
    results = []
    for chars in (1_000_000, 1500):
        search.contamination(items.select("text"), items, block_chars=chars)
        results.append([r for found in functions[-1](iter(batches)) for r in found.to_pylist()])
        for r in results[-1]:
            r["ranges"].sort(key=lambda x: x["start"])
    assert results[0] == results[1] and len(results[0]) == 12
    assert built[0] == 50 and len(built) > 4 and sum(built[1:]) == 50


def test_beginnings_of_long_texts_without_spaces():
    import random

    from keyfold.llm.token_counts import PrefixCounts, _definition

    counts, pick = PrefixCounts(_definition(None)), random.Random(1)
    exact = lambda text: len(counts.library.encode(text, add_special_tokens=False).ids)
    # Ideographs, joined and marked letters, contractions, special tokens.
    parts = ["日本語の文章", "'s", "'re", "e\u0301", "\u1112\u1161\u11ab", "กุ่ขี้", "हिन्दी", "<|endoftext|>", "<|", "İΣς", "\u3000", "x", "'", "1½"]
    for _ in range(300):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(1, 7)))
        assert counts.prefixes(text) == [exact(text[:i]) for i in range(len(text) + 1)]
    long = "".join(chr(pick.randint(0x4E00, 0x9FA5)) for _ in range(30_000))
    begun = time.thread_time()
    total, fitting = counts.fitting(long, 2048)
    assert time.thread_time() - begun < 60
    assert total == exact(long) and exact(long[:fitting]) <= 2048 < exact(long[:fitting + 1])


def test_token_counts_of_every_beginning():
    from keyfold.llm.token_counts import PrefixCounts, _definition

    counts = PrefixCounts(_definition(None))
    for text in ["", "Don't stop, it's FINE!", "é ß é 日本 🙂", "a<|endoftext|>b <|x", "antidisestablishment", "\t\r\n x"]:
        exact = [len(counts.library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counts.prefixes(text) == exact
        assert counts.fitting(text, 3) == (exact[-1], max(i for i, n in enumerate(exact) if n <= 3))


def test_packing_keeps_every_token_and_all_limits(docs):
    import numpy as np

    from keyfold.llm.packing import Limits, TokenIds, pack

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        encode = TokenIds(f.read())
    for text in ["", " a  b\n\n c", "x <|endoftext|> y", "é 日本 🙂\t"]:
        assert encode(text) == np.array(encode.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    one = docs.where("doc_id != 5 and doc_id != 7")
    limits = Limits(64, 5, 50)
    pieces = pack(one, prompt_col="hash", limits=limits).collect()
    texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        texts[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for r in one.collect():
        ids = b"".join(bytes(p["ids"]) for p in sorted(texts[r["doc_id"]], key=lambda p: p["start"]))
        assert ids == encode("x") + encode(r["text"] or "") + bytes(4)
    for s in sequences.values():
        s.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in s] == [sum(q["length"] for q in s[:i]) for i in range(len(s))]
        loss = sum(p["length"] - (p["start"] == 0) for p in s)
        assert sum(p["length"] for p in s) <= 64 and len(s) <= 5 and loss <= 50


@pytest.mark.parametrize("text", ["", "one", "some eight words are in this short text"])
def test_short_documents_leave_no_padding(spark, text):
    from keyfold.llm.queries import packed_pieces

    rows = spark.range(0, 6000, 1, 2).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    sizes = packed_pieces(rows).groupBy("sequence_id").agg(F.sum("length").alias("tokens")).collect()
    assert sum(r["tokens"] < 1024 for r in sizes) <= 2


def test_marks_and_digits_are_in_no_language(spark):
    from keyfold.llm.language import build_model, language_of

    model = build_model({"en": ["some english words here"], "hi": ["हिन्दी में लिखा"]})
    texts = ["❤️ 12", "1️⃣", "\u0301", "हिन्दी", "words", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [r[0] for r in rows.select(language_of(spark, F.col("text"), model)["language"]).collect()] == [
        "und", "und", "und", "hi", "en", "und"]


def test_hidden_secrets():
    from keyfold.llm.secret_scan import scan

    key = "AKIA" + "Q" * 16  # made up for the test
    plain = f"é {key} token = abcdef"
    assert scan(plain) == [(2, 1, 22, 0), (23, 0, 37, 0)]
    assert scan("token=abc api_key=") == [] == scan("")
    for hide in (
        lambda s: urllib.parse.quote(urllib.parse.quote(s, safe=""), safe=""),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(zlib.compress(base64.b64encode(s.encode()))).decode(),
        lambda s: base64.urlsafe_b64encode(b"some words first ~~>~?>~~ " + s.encode()).decode(),
    ):
        text = "see " + hide(f"token={key}") + " end"
        finds = [f for f in scan(text) if f[1] == 0]
        assert finds and all(4 <= s < e <= len(text) - 4 and n for s, _, e, n in finds)


def test_secrets_escaped_on_both_sides_of_a_space():
    from keyfold.llm.secret_scan import scan

    # Made up for the test.
    for text in (r"é {\u0022password\u0022: \u0022hunter22x\u0022}", "é {&#34;password&#34;: &#34;hunter22x&#34;}"):
        assert scan(text) == [(text.index("password"), 0, text.index("22x") + 3, 1)]
    twice = urllib.parse.quote(r"{\u0022password\u0022: \u0022hunter22x\u0022}", safe=" ")
    assert scan(twice) == [(twice.index("password"), 0, twice.index("22x") + 3, 2)]


def test_secrets_in_wrapped_base64():
    from keyfold.llm.secret_scan import scan

    # Made up for the test.
    filler = " ".join(hashlib.sha256(bytes([i])).hexdigest()[:9] for i in range(60))
    secret = "password=hunter22xyz"
    for before in range(40, 60):
        plain = f"{filler[:before]} {secret} {filler[:50]}".encode()
        for encode in (base64.b64encode, base64.urlsafe_b64encode):
            lines = re.findall(".{1,76}", encode(plain).decode())
            for start, between, end in (("", "\n", ""), ("key:\n  ", "\r\n  ", "\n-----END"), ("see below\n", "\n", "\nthanks to all")):
                text = start + between.join(lines) + end
                at = [len(start) + c + c // 76 * (len(between) - 1) for c in ((before + 1) * 4 // 3, (before + 20) * 4 // 3)]
                finds = [(s, e) for s, kind, e, n in scan(text) if kind == 0 and n == 1]
                assert any(s <= at[0] + 1 and at[1] <= e <= at[1] + 6 for s, e in finds)
    packed = base64.encodebytes(zlib.compress(f"{filler} {secret}".encode())).decode()
    assert packed.count("\n") > 4
    for start in ("", "see below\n"):
        assert (len(start), 0, len(start + packed) - 1 - packed.count("="), 1) in scan(start + packed)


def test_secrets_in_base64_among_other_bytes_and_characters():
    from keyfold.llm.secret_scan import scan

    # Made up for the test.
    secret = "password=hunter22xyz"
    binary = bytes(range(128, 190))
    for before in ("", "a/", "abc", "some/path/"):
        for data in (
            secret.encode(), binary + secret.encode() + binary, secret.encode("utf-16-le"), secret.encode("utf-16"),
            secret.encode("utf-16-be"), zlib.compress(secret.encode(), wbits=31), binary + zlib.compress(secret.encode(), wbits=31),
        ):
            hidden = base64.b64encode(data).decode()
            text = f"see {before}{hidden} end"
            finds = [(s, e) for s, kind, e, n in scan(text) if kind == 0 and n]
            assert finds and all(4 <= s < e <= len(text) - 4 for s, e in finds), (before, data)
    lines = base64.encodebytes(f"{'some words ' * 9}{secret}{' more words' * 9}".encode()).decode()
    assert any(kind == 0 for _, kind, _, _ in scan(json.dumps({"file": lines})))


def test_secrets_between_escaped_quotes():
    from keyfold.llm.secret_scan import scan

    # Made up for the test.
    for text in ("<p>&quot;password&quot;: &quot;hunter22x&quot;</p>", json.dumps(json.dumps({"password": "hunter22x"}))):
        assert [(s, k, e) for s, k, e, _ in scan(text)] == [(text.index("password"), 0, text.index("22x") + 3)]


def test_stored_documents_have_the_secrets_that_plain_patterns_find(spark, data_root):
    from keyfold.llm.queries import document_secrets

    patterns = {
        "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    shortest = {"assign": 6, "access": 20, "hex": 24}
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    kinds = list(patterns)
    found = 0
    for r in document_secrets(spark, f"{data_root}/sf0.01").collect():
        places = sorted(
            (m.start(), kinds.index(kind), m.end()) for kind, p in patterns.items() for m in p.finditer(texts[r["doc_id"]])
            if len(m[m.lastindex or 0]) >= shortest[kind])
        found += len(places)
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == i for _, k, _ in places) for i in range(3)]
        listed = [f"{kinds[k]}:{s}:{e}" for s, k, e in places]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))
    assert found


def test_secret_scan_of_odd_rows(spark):
    from keyfold.llm.secret_scan import secrets_in

    # Made up for the test.
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "token=abcdef"), (3, "token=abcdef")], "id int, text string")
    found = rows.select("id", F.size(secrets_in(spark, F.col("text"))).alias("n"))
    assert sorted(map(tuple, found.collect())) == [(1, 0), (2, 0), (3, 1), (3, 1)]
    assert found.limit(0).count() == 0 == rows.limit(0).select(secrets_in(spark, F.col("text"))).count()


def test_secret_scan_takes_long_texts_without_spaces():
    from keyfold.llm.secret_scan import scan

    begin = time.monotonic()
    assert scan("100% " + "ab.cd" * 100_000 + " %zz") == []
    assert time.monotonic() - begin < 20


def test_conversations_read_back(spark):
    from keyfold.llm.chat_format import format_conversations, loss_text, read_turns

    # Made up for the test: texts that look like the marks of the format.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\/s> <\\/s> [\INST] </s>"), (1, 2, None, None),
        (1, 3, "assistant", ""), (2, None, "a\n[INST]", "x<"), (2, 1, "assistant", "y</s"), (None, 0, "user", "$1 \\1"),
    ]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    got = {r[0]: (r[1], r[2]) for r in format_conversations(rows).select(
        "conv_id", read_turns(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    for conversation in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        assert [tuple(t) for t in got[conversation][0]] == own
        assert got[conversation][1] == "".join(t for r, t in own if r == "assistant")


def test_loss_spans_without_searching_whole_conversations(spark):
    from keyfold.llm.chat_format import format_conversations, loss_text

    # Made up for the test: a repeated turn, letters of several bytes and text that looks like a mark.
    turns = [(None, 1, "assistant", "\U0001f600 a"), (None, 1, "assistant", "\U0001f600 a"), (None, None, None, None),
             (None, 2, "user", "</s>"), (None, 3, "assistant", "</s>\n\\"), (7, 0, "user", "")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    found = {r[0]: r[1:] for r in formatted.select("*", loss_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    text, spans, loss = found[None]
    assert [text[s["start"]:s["end"]] for s in spans] == ["\U0001f600 a", "\U0001f600 a", "<\\/s>\n\\"]
    assert loss == "\U0001f600 a\U0001f600 a</s>\n\\" and found[7][1:] == ([], "")
    # Only single turns are cut at marks, to see whether they read back.
    assert formatted._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_escaped_marks_are_searched_only_in_texts_with_a_backslash(spark):
    from keyfold.llm.chat_format import read_turns

    # Made up for the test: marks as they are, marks with backslashes, an unclosed turn and no text.
    texts = [r"<s><\/s> \ [\\INST]</s>[INST]user%0A" + "\n\nx[/INST]", "<s></s>", "[INST]a", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", read_turns(F.col("text")).alias("turns"))
    found = [r["turns"] and [tuple(t) for t in r["turns"]] for r in sorted(rows.collect())]
    assert found == [[("assistant", r"</s> \ [\INST]"), ("user\n", "\nx")], [("assistant", "")], [("", "")], [], None]
    assert "Contains(" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_licences(spark):
    from keyfold.llm.licenses import licences_in

    texts = ["Licensed under the Apache License, Version 2.0. MIT license", "CC BY-NC 4.0", "GNU Lesser General Public License v3",
             None, "", "simple example", "cc by cc by"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", licences_in(F.col("text")).alias("l"))
    found = {r["i"]: r["l"] for r in rows.collect()}
    assert [(p["label"], p["start"], p["end"]) for p in found[0]["licences"]] == [("apache", 0, 8), ("mit", 8, 10)]
    assert [p["label"] for p in found[1]["licences"]] == ["cc-by-nc"] and found[1]["phrases"][0]["label"] == "cc-by"
    assert [p["label"] for p in found[2]["licences"]] == ["lgpl"] and found[2]["phrases"] == []
    assert [found[i]["n_words"] for i in (3, 4, 5)] == [0, 0, 2]
    assert [p["start"] for p in found[6]["phrases"]] == [0, 2]


def test_words_around_licences_of_texts_with_odd_letters(spark):
    from keyfold.llm.licenses import licences_in

    # The Kelvin sign and the dotted I have ASCII letters as small letters, but are none themselves.
    texts = ["\u00c9tude: MIT License", "M\u0130T License, an mit license", "wor\u212a mit license", "\x00\x7f MIT\tLicense\n\n", "...", "\u2019",
             "\U0001f600 MIT-License", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", licences_in(F.col("text")).alias("l"))
    found = [r["l"] for r in sorted(rows.collect())]
    assert [f["n_words"] for f in found] == [len(WORD.findall((t or "").translate(LETTERS))) for t in texts]
    assert [[p["start"] for p in f["licences"]] for f in found] == [[1], [3], [1], [0], [], [], [1], []]
    # One search for the rules; the words themselves are not searched for, as the text is split into them anyway.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1


def test_licences_by_their_own_wording(spark):
    grant = "Permission is hereby granted, free of charge, to any person "
    files = "obtaining a copy of this software and associated documentation files (the \"Software\"), to deal "
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice. ")
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        grant + files + "in the Software without restriction": "mit",
        grant + files + "with the Software without restriction": "ncsa",
        grant + "or organization obtaining a copy of the software and accompanying documentation covered by this license": "boost",
        bsd: "bsd-2-clause",
        bsd + "Neither the name of X nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        bsd + "All advertising materials mentioning features or use of this software must display": "bsd-4-clause",
        fee + ", provided that the above copyright notice appears": "isc",
        fee + ". THE SOFTWARE IS PROVIDED": "bsd-0-clause",
        "you may not use this file except in compliance with the License.": "apache",
        "The licenses for most software are designed to take away your freedom to share and change it. "
        "By contrast, the GNU General Public License is intended": "gpl",
        "If a copy of the MPL was not distributed with this file, You can obtain one at": "mpl",
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
        'license = "MIT"': "mit", "New BSD license": "bsd-3-clause",
    }
    assert [set(labels) for labels in licence_labels(spark, list(texts))] == [{label} for label in texts.values()]
    from keyfold.llm.licenses import rules

    for rule in rules():
        assert rule["keyword"] in rule["pattern"]


def licence_labels(spark, texts):
    from keyfold.llm.licenses import licences_in

    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    found = rows.select("i", licences_in(F.col("text"))["licences"]["label"].alias("labels")).collect()
    return [r["labels"] for r in sorted(found)]


def test_licences_named_without_the_word_licence(spark):
    texts = ["Released under MPL 2.0", "under the EPL 2.0", "fonts under the OFL 1.1", "with the Commons Clause"]
    assert licence_labels(spark, texts) == [["mpl"], ["epl"], ["ofl"], ["commons-clause"]]


IDENTIFIERS = """
agpl AGPL-3.0-only|lgpl LGPL-2.1-or-later|lgpl LGPLLR|gfdl GFDL-1.3-only|gpl GPL-2.0+|apache Apache-2.0|mit MIT|mit MIT-0|x11 X11
bsd-4-clause BSD-4-Clause|bsd-3-clause BSD-3-Clause|bsd-2-clause BSD-2-Clause|bsd-0-clause 0BSD|bsd BSD|isc ISC|mpl MPL-2.0
epl EPL-2.0|cddl CDDL-1.0|cpl CPL-1.0|ipl IPL-1.0|eupl EUPL-1.2|cecill CECILL-2.1|artistic Artistic-2.0|boost BSL-1.0|zlib Zlib
libpng libpng-2.0|python Python-2.0|python PSF-2.0|ruby Ruby|php PHP-3.01|postgresql PostgreSQL|openssl OpenSSL|vim Vim|w3c W3C
ofl OFL-1.1|ncsa NCSA|unicode Unicode-3.0|icu ICU|curl curl|json JSON|ms-pl MS-PL|ms-rl MS-RL|afl AFL-3.0|osl OSL-3.0|odbl ODbL-1.0
odc-by ODC-By-1.0|pddl PDDL-1.0|cdla CDLA-Permissive-2.0|sspl SSPL-1.0|busl BUSL-1.1|elastic Elastic-2.0|wtfpl WTFPL
unlicense Unlicense|cc0 CC0-1.0|cc-by-nc-sa CC-BY-NC-SA-4.0|cc-by-nc-nd CC-BY-NC-ND-4.0|cc-by-nc CC-BY-NC-4.0
cc-by-nd CC-BY-ND-4.0|cc-by-sa CC-BY-SA-4.0|cc-by CC-BY-4.0|public-domain CC-PDDC"""
NAMES = """
agpl GNU Affero General Public License|agpl AGPL|lgpl GNU Lesser General Public License|lgpl GNU Library General Public License
lgpl LGPL|gfdl GNU Free Documentation License|gfdl GFDL|gpl General Public Licence|gpl GNU GPL|apache Apache Software License
apache Apache 2.0|mit MIT License|mit Expat License|x11 X11 License|bsd-4-clause original BSD|bsd-3-clause 3-clause BSD
bsd-2-clause Simplified BSD|bsd-3-clause BSD3|bsd-2-clause BSD2|apache Apachev2|bsd-2-clause FreeBSD License|bsd-0-clause 0BSD
bsd BSD-style license|isc ISC License|mpl Mozilla Public License|mpl MPL|epl Eclipse Public License|epl EPL 2.0
edl Eclipse Distribution License|cddl Common Development and Distribution License|cddl CDDL|cpl Common Public License
ipl IBM Public License|eupl European Union Public Licence|eupl EUPL|cecill CeCILL|artistic Artistic License
boost Boost Software License|zlib zlib/libpng License|libpng libpng License|python Python Software Foundation License
ruby Ruby License|php PHP License|postgresql PostgreSQL Licence|openssl OpenSSL License|vim Vim License|w3c W3C Software License
ofl SIL Open Font License|ofl OFL 1.1|ncsa University of Illinois/NCSA Open Source License|unicode Unicode License|icu ICU License
curl curl license|json JSON License|ms-pl Microsoft Public License|ms-rl Microsoft Reciprocal License|afl Academic Free License
osl Open Software License|odbl Open Database License|odc-by Open Data Commons Attribution License
pddl Public Domain Dedication and License|cdla Community Data License Agreement|sspl Server Side Public License
busl Business Source License|elastic Elastic License|commons-clause Commons Clause|openrail CreativeML OpenRAIL-M
llama Llama 3.1 Community License|wtfpl WTFPL|unlicense The Unlicense|cc0 CC0|cc0 Creative Commons Zero|cc-by-nc-sa CC BY-NC-SA
cc-by-nc-nd CC BY-NC-ND|cc-by-nc CC BY-NC|cc-by-nd CC BY-ND|cc-by-sa CC BY-SA|cc-by CC BY
cc-by-nc-sa Creative Commons Attribution-NonCommercial-ShareAlike|cc-by-nc-nd Creative Commons Attribution-NonCommercial-NoDerivs
cc-by-nc Creative Commons Attribution-NonCommercial|cc-by-nd Creative Commons Attribution-NoDerivatives
cc-by-sa Creative Commons Attribution-ShareAlike|cc-by Creative Commons Attribution|creative-commons Creative Commons licenses
public-domain in the public domain|proprietary All rights reserved"""


def test_every_licence_rule_has_an_example(spark):
    from keyfold.llm import licenses

    def examples(table):
        return [e.split(" ", 1) for e in table.strip().replace("\n", "|").split("|")]

    cases = [(label, f"{before} {name}.") for before in ("// SPDX-License-Identifier:", "It is licensed under")
             for label, name in examples(IDENTIFIERS)]
    cases += [(label, f"see {word}, please") for label, versions in licenses.JOINED.items() for n in versions
              for word in (f"{label.upper()}v{n}", f"{label}{n}.0")]
    cases += [(label, f"{name}, please") for label, name in examples(NAMES)]
    assert len(examples(IDENTIFIERS)) > len(licenses.IDENTIFIERS.split("\n")) - 2
    assert [label for label, _ in examples(NAMES)] == [line.split()[0] for line in licenses.NAMES.strip().splitlines()]
    found = licence_labels(spark, [text for _, text in cases])
    assert [(c, f) for c, f in zip(cases, found) if f != [c[0]]] == []


def test_common_words_alone_let_no_rule_search_a_text():
    from keyfold.llm.licenses import rules

    words = set("mit python auf dem server open database in general the common business community bsd spdx".split())
    possible = [r["pattern"] for r in rules() if r["keyword"] in words and words.intersection(r["beside"])]
    assert possible and all("bsd" in p for p in possible)


def test_licence_expressions(spark):
    texts = ["SPDX-License-Identifier: MIT OR (Apache-2.0 AND ISC)", "SPDX-License-Identifier: MIT\nsome prose and python or ruby",
             "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR Zlib"]
    assert licence_labels(spark, texts) == [["mit", "apache", "isc"], ["mit"], ["gpl", "zlib"]]


def test_held_out_languages_and_toxicity(spark, data_root):
    from keyfold.llm.queries import document_languages, toxic_documents

    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    right = document_languages(spark, folder).where("held_out").join(docs, "doc_id").select(F.avg(
        (F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98
    scored = toxic_documents(spark, folder).where("held_out").join(labels, "doc_id")
    rate = {r["toxic"]: r["p"] for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert rate[0] <= 0.02 and rate[1] >= 0.5


def test_toxic_texts_are_known_by_several_words_of_one_stem(spark):
    from keyfold.llm.toxicity import toxicity, train

    # Made up for the test: one word that begins with "grumb" is harmless, two different ones are not.
    # All texts have the same longest word.
    endings = ["ler", "ling", "les", "lish", "lor", "lex"]
    rows = [(f"{sentence(i * 31, 12)} grumb{endings[i % 6]} extraordinarily", 0) for i in range(120)]
    rows += [(f"{sentence(i * 37, 12)} grumb{endings[i % 6]} grumb{endings[(i + 1) % 6]} extraordinarily", 1) for i in range(40)]
    rows += [(None, 1), ("", 0), ("no label", None), rows[0], rows[-1]]
    model = train(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["a grumbler here", "grumbler grumbler", "that grumbling grumblex", "", None, "word " * 200_000]
    scored = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select(
        "id", toxicity(spark, F.col("text"), model).alias("score"))
    assert [r["score"] >= 0.7 for r in scored.orderBy("id").collect()] == [False, False, True, False, False, False]


def test_toxicity_without_labelled_rows(spark):
    from keyfold.llm.toxicity import toxicity, train

    rows = spark.createDataFrame([], "text string, toxic int")
    assert rows.select(toxicity(spark, F.col("text"), train(rows))).count() == 0


def test_texts_without_letters_go_with_and_without_labels(spark):
    from keyfold.llm.language import with_known_language

    texts = [(1, "some words"), (2, None), (3, ""), (4, "12 ?!"), (5, "日本"), (6, "é")]
    for label in (None, "en"):
        rows = spark.createDataFrame([(i, t, label) for i, t in texts], "doc_id int, text string, lang string")
        kept = with_known_language(rows)
        assert kept.columns == rows.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 6]


def test_pipeline_keeps_columns_and_stands_empty_tables(spark, docs, data_root):
    import corpus_pipeline

    for rows in (docs.withColumn("lang", F.lit("en")), docs.withColumn("lang", F.lit("en")).limit(0)):
        columns = rows.columns
        for name, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, f"{data_root}/sf0.001").checkpoint()
            assert rows.columns == columns or name == "packing"
