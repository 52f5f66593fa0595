"""The named text queries on a small folder of tables, against plain Python; all texts are made up for the test."""

import base64
import hashlib
import os
import re
import struct
import zlib

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from gondola.llm import queries
from gondola.llm.pieces import PATTERN

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
REPEATED = "This line stands in every document of the shop, word for word."
DOCS = {
    1: None, 2: "", 3: f"Well, {PASSAGE.upper()}! And so on.", 4: "short item", 5: PASSAGE.replace("seven", "7"),
    6: "word " * 600 + "short item", 7: "naïve café\n\n  " + REPEATED, **{i: f"{REPEATED} \nnumber {i}" for i in range(10, 15)},
}
ITEMS = {"b": PASSAGE, "a": "Short item.", "c": None, "10": PASSAGE + " fifteen"}
PAGES = {1: "<p>a</p>", 2: "<p>é</p>", 3: "<p>a</p>", 4: None, 5: ""}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(DOCS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(i, f"http://x/{i}", html) for i, html in PAGES.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_contamination(spark, folder):
    expected = []
    for doc, text in DOCS.items():
        own, hit, found = words(text), set(), set()
        for item, passage in ITEMS.items():
            theirs = words(passage)
            size = min(13, len(theirs))
            windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        expected.append((doc, len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(own)))
    got = rows(queries.benchmark_contamination(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == sorted(expected)
    assert [r[0] for r in got if r[5]] == [3, 4] and dict((r[0], r[2]) for r in got)[6] == 2


def test_token_digests(spark, folder):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {doc: library.encode_ordinary(text or "") for doc, text in DOCS.items()}
    got = rows(queries.token_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert got == [(doc, len(x), sha(struct.pack(f"<{len(x)}I", *x)), sha(DOCS[doc] or "")) for doc, x in sorted(ids.items())]


def test_token_records(spark, folder):
    library, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, []
    for doc, text in sorted(DOCS.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert rows(queries.token_records(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_page_archives(spark, folder):
    expected = []
    for page, html in PAGES.items():
        payload, last = (html or "").encode(), max(i for i, other in PAGES.items() if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, *(("response", None) if page == last else ("revisit", last))))
    got = queries.page_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == expected


def test_lines_in_common(spark, folder):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.without_repeated_lines(spark, folder).collect()}
    assert got[1] == got[2] == (1, 0, sha("")) and got[7] == (3, 1, sha("naïve café\n"))
    assert got[10] == (2, 1, sha("number 10")) and got[14] == (2, 0, sha(DOCS[14]))
