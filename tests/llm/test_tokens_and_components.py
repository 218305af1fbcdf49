"""Token files, aligned vocabularies and whitened components against plain computations, with odd rows."""

import collections
import hashlib
import os
import tempfile

import numpy as np
import pytest

SCHEMA = "doc_id bigint, text string, ids string, id string, start string, links string"


@pytest.fixture(scope="module")
def docs(spark):
    # Made up for the test: control strings, marks that normalisation joins, text without spaces.
    texts = [
        (7, "Hello there, it's the 2nd line.\nAnother  one\t!"), (3, None), (5, ""), (5, "the id again"), (None, "no id"),
        (4, "café café STRASSE İstanbul ΣΣ don't"), (9, "<|endoftext|> and <|startoftext|>x</s> <s>"),
        (2, "日本語の文章です" * 40), (1, "\U0001f600 ok ▁ ▁x"), (8, "word " * 9000), (6, "a b  c   d\n\n e"),
        (11, "same"), (11, "same"), (10, " leading and trailing "), (12, "  x­z \x00 \x7f ''' 's"),
    ]
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def written(spark, docs):
    from keyfold.llm.token_files import write_token_files

    path = tempfile.mkdtemp(prefix="token-files-") + "/all"
    write_token_files(docs.repartition(3), path, length=64)
    return path


def test_token_files_hold_the_librarys_ids_in_order(spark, docs, written):
    from tokenizers import Tokenizer

    from keyfold.llm.token_files import read_token_files

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = collections.Counter(
        (r["doc_id"], tuple(library.encode(r["text"] or "", add_special_tokens=False).ids) + (2,)) for r in docs.collect())
    rows = sorted(read_token_files(spark, written).collect(), key=lambda r: r["start"])
    ids = [tuple(np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert collections.Counter(zip([r["id"] for r in rows], ids)) == expected
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(i) for i in ids])[:-1].tolist()
    order = [-1 if r["id"] is None else r["id"] for r in rows]
    assert order == sorted(order)


def test_sequences_are_views_of_equal_length(spark, written):
    from keyfold.llm.token_files import Sequences, read_token_files

    sequences = Sequences(written)
    all_ids = []
    for i in range(len(sequences)):
        ids, mask = sequences[i]
        assert len(ids) == len(mask) == 64 and not ids.flags["OWNDATA"] and not ids.flags["WRITEABLE"]
        all_ids += ids[mask].tolist()
    rows = sorted(read_token_files(spark, written).collect(), key=lambda r: r["start"])
    assert all_ids == [i for r in rows for i in np.frombuffer(r["ids"], "<u4").tolist()]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_texts_longer_than_a_batch_of_sequences(spark, monkeypatch):
    from keyfold.llm import token_files

    path = tempfile.mkdtemp(prefix="token-files-") + "/long"
    writer = token_files._Writer(path, "bigint", 2, 8)
    monkeypatch.setattr(token_files, "_BATCH", 32)
    monkeypatch.setattr(token_files, "TaskContext", type("Task", (), {"get": lambda: type("T", (), {"partitionId": lambda s: 0})()}))
    import pyarrow as pa

    lengths = [1, 100, 16, 15, 1, 33, 2]
    own = [np.arange(n, dtype="<u2").tobytes() for n in lengths]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7), pa.int64()), pa.array(own, pa.binary())], ["id", "ids"])
    writer.commit([writer.write(iter([batch.slice(0, 3), batch.slice(3)]))])
    reader = token_files._Reader(path)
    read = [r for part in reader.partitions() for b in reader.read(part) for r in b.to_pylist()]
    assert [(r["id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read] == [(i, list(range(n))) for i, n in enumerate(lengths)]
    with pytest.raises(FileExistsError):
        writer.commit([])


def test_no_texts_give_no_rows(spark, docs):
    from keyfold.llm.token_alignment import align_tokens
    from keyfold.llm.token_files import Sequences, read_token_files, write_token_files

    path = tempfile.mkdtemp(prefix="token-files-") + "/none"
    write_token_files(docs.limit(0), path)
    assert read_token_files(spark, path).count() == 0 and len(Sequences(path)) == 0
    assert align_tokens(docs.limit(0)).count() == 0


def aligned_plainly(text, a_library, b_library):
    """Tokens, groups and links of one text, by comparing byte ranges pair by pair."""
    from tokenizers.pre_tokenizers import ByteLevel

    printable = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    if not text:
        return [], []
    a = [(i, bytes(byte_of[c] for c in a_library.id_to_token(i))) for i in a_library.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in b_library.encode(text):
        piece = b_library.id_to_piece(i)
        b.append((i, bytes([int(piece[3:-1], 16)]) if b_library.is_byte(i) else piece.replace("▁", " ").encode()))
    spelled = (" " + text).encode()
    if b"".join(t for _, t in a) != spelled or b"".join(t for _, t in b) != spelled:
        return [], []
    groups, links, i, j = [], [], 0, 0
    a_end, b_end, left, right = len(a[0][1]), len(b[0][1]), [a[0][0]], [b[0][0]]
    while True:
        links.append((a[i][0], b[j][0]))
        if a_end == b_end:
            groups.append((left, right))
            i, j = i + 1, j + 1
            if i == len(a):
                return groups, links
            a_end, b_end, left, right = a_end + len(a[i][1]), b_end + len(b[j][1]), [a[i][0]], [b[j][0]]
        elif a_end < b_end:
            i += 1
            a_end += len(a[i][1])
            left.append(a[i][0])
        else:
            j += 1
            b_end += len(b[j][1])
            right.append(b[j][0])


@pytest.mark.parametrize("chunk,piece", [(8 << 20, 1 << 20), (300, 64)])
def test_aligned_tokens_equal_a_walk_over_both(docs, monkeypatch, chunk, piece):
    import sentencepiece
    from tokenizers import Tokenizer

    from keyfold.llm import token_alignment as alignment

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    vocabularies = alignment.Vocabularies(open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8").read(),
                                          open(os.path.join(folder, "piece_bpe_32k.model"), "rb").read())
    monkeypatch.setattr(alignment, "_SLICE", piece)
    rows = docs.collect()
    plain = [aligned_plainly(r["text"], a, b) for r in rows]
    assert sum(not links for _, links in plain) == 3 and any(len(x) * len(y) > 1 for groups, _ in plain for x, y in groups)
    part = alignment._Chunk(vocabularies, False)
    for r in rows:
        part.add(r["doc_id"], r["text"] or "")
    import pyarrow as pa

    found = [r for batch in part.rows(0, pa.int64()) for r in batch.to_pylist()]
    pairs = [(p["a"], p["b"]) for p in found[0]["pairs"]]
    for r, (groups, links) in zip(found, plain):
        assert r["groups"] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert [pairs[i] for i in np.frombuffer(r["links"], "<u4")] == links
        assert r["n_group_links"] == sum(len(x) * len(y) for x, y in groups)
        assert (r["n_groups"], r["n_links"]) == (len(groups), len(links))


def test_links_are_counted_over_all_texts(docs):
    import sentencepiece
    from tokenizers import Tokenizer

    from keyfold.llm.token_alignment import align_tokens

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = [(r["doc_id"], *aligned_plainly(r["text"], a, b)) for r in docs.collect()]
    count = collections.Counter(link for _, _, links in plain for link in links)
    best = collections.defaultdict(int)
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    expected = collections.Counter()
    for i, groups, links in plain:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected[i, hashlib.sha256(text.encode()).hexdigest() if text else "", sum(count[x] == best[x[1]] for x in links),
                 sum(count[x] for x in links)] += 1
    found = align_tokens(docs.repartition(3), digest=True).collect()
    assert collections.Counter((r["doc_id"], r["groups"], r["n_best"], r["count_sum"]) for r in found) == expected


def test_a_long_group_has_its_links_counted_but_not_listed():
    from keyfold.llm.token_alignment import Alignment, row_sizes

    ends = np.arange(2, 2_000_001, 2)
    aligned = Alignment(ends, np.append(ends[:-1] + 1, ends[-1]))
    assert len(aligned.group_ends) == 1 and row_sizes(*aligned.group_matrices()).sum() == len(ends) ** 2
    small = Alignment(np.array([2, 4, 5]), np.array([3, 5]))
    assert [x.tolist() for x in small.group_links()] == [[0, 0, 1, 1, 2, 2], [0, 1, 0, 1, 0, 1]]
    assert [x.tolist() for x in small.links()] == [[0, 1, 1, 2], [0, 0, 1, 1]]


@pytest.mark.parametrize("values", [
    [5.0, 3, 2, 1, 0.5, 0], [1, 1, 1, 1], [1, 0, -1], [1e9, 1, 1, 1e-3], [0, 0, 0], [7], [3, 3, 1, 1, 1, 0, 0, 0], list(range(90))])
def test_components_are_eigenvectors(values):
    from keyfold.llm.whitening import components

    values = np.array(values, float)
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = components(matrix, 4)
    size = max(1e-300, np.abs(values).max())
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-13 * size, rtol=0)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size + 1e-300
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_whitened_rows_equal_a_plain_computation(spark):
    from keyfold.llm.whitening import whitened_components

    random = np.random.default_rng(5)
    vectors = (random.standard_normal((80, 6)) * [3, 2, 1, .5, .2, .1]).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(500 + i, vectors[0].tolist(), 1, "x") for i in range(200)]
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] + [0.0] * 5, [float("-inf")] + [0.0] * 5]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component int, n string")
    found = whitened_components(table.repartition(5)).toPandas()

    x = np.floor(vectors.astype(float) * 256).astype(int)
    n, total = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert sorted(found["vec_id"].unique()) == [*range(80), *range(500, 700)] and len(found) == 4 * 280
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-10
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:80]
    expected = (x - total / n) @ axes / np.sqrt(values)
    assert np.allclose(wide * np.sign((wide * expected).sum(0)), expected, atol=1e-9)
    deviation = found[found["component"] == 1].set_index("vec_id")["deviation"]
    assert [deviation[i] for i in range(80)] == [int(((n * v - total) ** 2).sum()) for v in x]
    assert np.allclose(found.groupby("component")["explained"].first(), values / np.trace(np.cov(x.T, bias=True)))


def test_vectors_without_variance_give_no_rows(spark):
    from keyfold.llm.whitening import whitened_components

    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id int, embedding array<double>")
    assert whitened_components(same).count() == 0 and whitened_components(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 0.0, 1e30 * (i == 3)]) for i in range(4)], "vec_id int, embedding array<double>")
    huge = whitened_components(line).collect()
    assert {r["component"] for r in huge} == {1} and {r["deviation"] for r in huge} == {None}
