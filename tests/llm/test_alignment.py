"""Token alignment, against a plain computation on texts made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from gondola.llm import alignment
from gondola.llm.alignment import Tables, alignment_scores, byte_level_tokens, count_pairs, encode_twice, piece_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "Unglaublich schöne Straßenbahnhaltestellen", "naïve façade 中文字 🙂", "  two  spaces \t\n end ", " ", "  ", "\n",
         "<s> <|endoftext|> </s> <0x41>", "aaaa" * 30, "\x00\x01", "a▁b", "", None, "Tokenization of uncommonly longwinded antidisestablishmentarianism", "l'été 1234567 !!!"]


def spans(ids, tokens):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(tokens[i]), i))
        at += len(tokens[i])
    return out


@pytest.mark.parametrize("common", [1 << 18, 3])
def test_links_and_counts(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)  # with 3, most pairs meet their counts in the join
    a_tokens, model, library = byte_level_tokens(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), Tokenizer.from_file(FILES[0])
    b_tokens, library.encode_special_tokens = piece_tokens(model), True
    links, groups, sizes = {}, {}, {}
    for i, text in enumerate(TEXTS):
        a = spans(library.encode(f" {text}", add_special_tokens=False).ids if text else [], a_tokens)
        b = spans(model.encode(text) if text else [], b_tokens)
        if b"".join(b_tokens[x] for *_, x in b) != f" {text}".encode():
            a = b = []
        sizes[i] = len(a), len(b)
        links[i] = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        inside = lambda side, low, high: ",".join(str(x) for _, e, x in side if low < e <= high)
        groups[i] = [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts)]
    counts = Counter(pair for x in links.values() for pair in set(x))
    best = {a: max(n for (a2, _), n in counts.items() if a2 == a) for a, _ in counts}
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "row long, text string").withColumnRenamed("row", "doc_id").selectExpr("*", "'x' AS row")
    aligned, tables = encode_twice(docs, *FILES), Tables.from_files(*FILES)
    pairs = count_pairs(aligned, tables)
    assert {(r.a_id, r.b_id): r.docs for r in pairs.collect()} == counts
    got = {r.doc_id: tuple(r)[1:] for r in alignment_scores(aligned, pairs, tables).collect()}
    for i, own in links.items():
        digest = hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if own else ""
        assert got[i] == (*sizes[i], len(groups[i]), len(own), sum(counts[x] == best[x[0]] for x in own), sum(counts[x] for x in own), digest), TEXTS[i]


def test_alignment_of_no_documents(spark):
    aligned, tables = encode_twice(spark.createDataFrame([], "doc_id long, text string"), *FILES), Tables.from_files(*FILES)
    assert alignment_scores(aligned, count_pairs(aligned, tables), tables).count() == 0
