"""Operators with an exact answer, against plain computations on small rows made up for the tests."""

import base64
import functools
import hashlib
import io
import itertools
import math
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gondola.llm import contexttree
from gondola.llm.bpe import BytePairEncoder, decode_ids, encode_texts
from gondola.llm.contexttree import score_texts
from gondola.llm.jaccard import jaccard_components
from gondola.llm.nearest import nearest_neighbours
from gondola.llm.pieces import PATTERN
from gondola.llm.records import read_records, write_records
from gondola.llm.warc import read_packages, write_packages, zip_members
from gondola.llm.winnowing import contaminated_words

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = ["", None, " \t\n", "one", "Ünï çödé 漢字 — “quotes” 🙂", "a\r\nb\x00c", "x" * 70_000, "it's  1234  we'll\n\n\n go", "a a a a a a a a a a"]


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


@pytest.fixture(scope="module")
def texts():
    """Random prose with near copies, exact copies and odd rows."""
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(300)]
    out = list(ODD)
    for size in (5, 30, 120, 400):
        for _ in range(4):
            base = random.choices(vocabulary, k=size)
            out += [" ".join(base), " ".join(base).upper()]
            for _ in range(3):
                changed = list(base)
                changed[random.randrange(size)] = "new"
                out.append(" ".join(changed))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, gram string, score double").repartition(3)


def test_near_duplicate_groups(docs, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, 5, 80).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_benchmark_words(spark, docs, texts):
    long = [t for t in texts if len(words(t)) == 120]
    items = [("b", "zz " + long[0][:90] + " zz"), ("a", " ".join(long[3].split()[20:60])), ("s", "New"), ("n", None), ("e", "?!"), ("b2", long[0])]
    alnum = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text, alnum), set(), set()
        for name, item in items:
            v = words(item, alnum)
            n = min(13, len(v))
            windows = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1) if n else ():
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(name)
        expected[i] = (len(w), len(hit), sorted(found))
    got = contaminated_words(docs, spark.createDataFrame(items, "item_id string, text string"), 13).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == expected and len(got) == len(texts)


def test_encoding_equals_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = BytePairEncoder.from_file(path)
    for r in decode_ids(encode_texts(docs, encoder), encoder).collect():
        text = texts[r.doc_id] or ""
        assert r.token_ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_records_come_back(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = write_records(docs, str(tmp_path), path, end_id=2)
    for seed in (None, 5):
        start = 0
        for r in sorted(read_records(files, seed).collect()):
            ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
            assert (r.start, r.token_ids) == (start, ids)
            start += len(ids)


def test_word_counts_and_code_lengths(spark, docs, texts):
    training = docs.where("doc_id % 3 != 0")
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in [*words(t), None])
    total = sum(counts.values())
    for r in score_texts(docs, training).collect():
        tokens = [*words(texts[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    seen = score_texts(docs, docs).agg(F.sum("score")).first()[0]
    assert seen > score_texts(docs, docs.limit(0)).agg(F.sum("score")).first()[0]


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, []), (1020, [0.0] * 16), (1030, [None] + [1.0] * 15), (1040, [float("nan")] * 16), (1050, [1.0, 2.0]), (1055, [3.0, 1.0])]
    df = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    found, hits = {}, 0
    for r in nearest_neighbours(df, F.col("id") % 10 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(found) == {*range(0, 600, 10), 1050} and found[1050] == [(1055, 5.0)]
    for q in range(0, 600, 10):
        near = vectors.astype(float) @ vectors[q].astype(float)
        near[q] = -np.inf
        best = np.lexsort([np.arange(600), -near.round(9)])[:20]
        hits += len({i for i, _ in found[q]} & set(best.tolist()))
        assert len(found[q]) == 20 and found[q] == sorted(found[q], key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(near[i]) for i, s in found[q])
    assert hits >= 0.9 * 20 * 60


def test_archived_pages(spark, tmp_path):
    pages = [(5, "http://a/ b", "<p>é</p>"), (9, None, "<p>é</p>"), (7, "http://c", None), (8, "http://d\r\nX: y", ""), (1, "u", "x\r\n\r\ny" * 9000), (None, "n", "<p>é</p>")]
    packages = write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    got = {r.record_id: r for r in read_packages(packages).collect()}
    assert len(got) == len(pages)
    kinds = {5: 9, 7: 8}
    for page_id, _, html in pages:
        r = got[f"urn:page:{page_id}"] if page_id else next(x for n, x in got.items() if n.startswith("urn:unnamed"))
        payload = (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        first = kinds.get(page_id, 9 if page_id is None else None)
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first}") if first else ("response", None))
        assert (r.payload is None) if first else (bytes(r.payload) == payload)
    assert write_packages(spark.createDataFrame(pages[:0], "page_id long, url string, html string"), str(tmp_path)).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_zip_directory(wide, monkeypatch):
    if wide:  # the library then writes ZIP64 records for small files too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("archive/é.warc", b"0123456789abcdef")
        package.writestr("b", b"x" * 50)
        package.comment = b"PK\5\6 is no end record here, only a comment"
    file = pa.PythonFile(io.BytesIO(out.getvalue()), "r")
    members = zip_members(file)
    assert [(m.name, m.size) for m in members] == [("archive/é.warc", 16), ("b", 50)]
    file.seek(members[0].start(file))
    assert file.read(16) == b"0123456789abcdef"


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert jaccard_components(none).count() == contaminated_words(none, items).count() == score_texts(none, none).count() == 0
    assert contaminated_words(docs, items.limit(0)).where("n_hit > 0").count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<float>")
    assert nearest_neighbours(vectors, F.lit(True)).count() == 0


def _code_length(training, text):
    """Bits of a text by context-tree weighting over contexts of up to five bytes, one decision at a time."""
    def stream(t):
        return b"".join(b" " + w.encode() for w in words(t)) + b"\0"

    def steps(t):
        data = bytes(5) + stream(t)
        for i in range(5, len(data)):
            for bit in range(8):
                yield data[i - 5:i], (1 << bit) | data[i] >> (8 - bit), data[i] >> (7 - bit) & 1

    seen, children, counts = {}, {}, Counter()
    for t, times in Counter(training).items():
        for step, n in Counter(steps(t)).items():
            counts[step] += n * times
    for (before, prefix, one), times in counts.items():
        for depth in range(6):
            node = before[5 - depth:], prefix
            seen.setdefault(node, [0, 0])[one] += times
            if depth:
                children.setdefault((before[6 - depth:], prefix), set()).add(node)

    @functools.cache
    def weighed(node):
        """(log probability of what the node saw, its weight for its own estimate)"""
        zeros, ones = seen[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if node not in children:
            return own, 1
        mixed = np.logaddexp(own, sum(weighed(c)[0] for c in children[node])) - math.log(2)
        return mixed, math.exp(own - math.log(2) - mixed)

    bits = 0
    for before, prefix, one in steps(text):
        p, rest = 0.5, 1
        settled = 0
        for depth in range(6):
            node = before[5 - depth:], prefix
            if node not in seen:
                break
            zeros, ones = seen[node]
            estimate, itself = (ones + 0.5) / (zeros + ones + 1), weighed(node)[1]
            p = settled + rest * estimate
            settled, rest = settled + rest * itself * estimate, rest * (1 - itself)
        bits -= math.log2(p if one else 1 - p)
    return bits


@pytest.mark.parametrize("common", [1 << 21, 50, 1])
def test_rare_contexts_count_in_large_trainings(spark, monkeypatch, common):
    monkeypatch.setattr(contexttree, "COMMON_CODES", common)
    training = ["river stone " * 5_000] * 12 + ["a quokka met a numbat", "the quokka slept"]  # each rare word is one part in a million
    texts = ["quokka", "numbat river", "Unseen wörds", "", "stone " * 40 + "zz " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r.doc_id: r for r in score_texts(docs, spark.createDataFrame([(t,) for t in training], "text string")).collect()}
    for i, text in enumerate(texts):
        assert -got[i].score / math.log10(2) == pytest.approx(_code_length(training, text), rel=1e-6), text
