"""Operators that learn or compare by degree, on texts made up for the tests."""

import random

import numpy as np
import pytest

from gondola.llm.labelmodel import fit_label_model, posterior_of_kinds
from gondola.llm.licences import NOTICES, full_texts, scan_licences, versioned_notices
from gondola.llm.quality import fit_quality, score_quality
from gondola.llm.toxicity import fit_toxicity, score_toxicity

WORDS = ["river", "table", "green", "walk", "seven", "music", "paper", "light", "stone", "bread", "window", "garden", "small", "often", "letter"]


def prose(size):
    return " ".join(a + b for a, b in zip(random.choices(WORDS, k=size), random.choices(WORDS, k=size))).capitalize() + "."


def test_label_model_finds_the_accurate_voters():
    random_ = np.random.default_rng(0)
    truth = random_.random(4000) < 0.3
    accuracy = np.array([0.9, 0.8, 0.6, 0.6])
    votes = np.where((random_.random((4000, 4)) < accuracy) == truth[:, None], 1, -1)
    votes = np.concatenate([votes, votes[:, 3:], votes[:, 3:]], 1)  # two voters that only repeat the fourth
    model = fit_label_model(votes, np.where(votes[:, 0] > 0, 0.8, 0.2))
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.88
    assert model.weights[3:].max() < 0.5 < model.weights[0]


def test_label_model_corrects_wrong_marks():
    random_ = np.random.default_rng(4)
    truth = random_.random(5000) < 0.2
    said = random_.random((5000, 30)) < np.where(truth[:, None], 0.3, 0.02)  # voters that each know some of the texts
    wrong = random_.random(5000) < 0.1
    mark = truth ^ wrong
    votes = np.where(np.concatenate([said, mark[:, None]], 1), 1, -1)
    found = fit_label_model(votes, mark * 0.98 + 0.01, independent=30).posterior(votes) > 0.5
    assert (found == truth)[wrong].mean() > 0.9 and (found == truth)[~wrong].mean() > 0.99


def test_label_model_overrules_loose_voters():
    random_ = np.random.default_rng(5)
    junk, kind = random_.random(8000) < 0.15, random_.integers(0, 4, 8000)
    sees = [junk & (kind == k) for k in range(4)]  # each of these knows one kind of junk
    sees += [(junk & (kind // 2 == k)) | (random_.random(8000) < 0.03) for k in range(2)]  # these know two, and often err
    votes = np.where(np.stack(sees, 1), -1, 1)
    found = posterior_of_kinds(votes) < 0.5
    wrong = (votes < 0).any(1) != junk
    assert wrong.sum() > 100 and (found == junk)[wrong].mean() > 0.95 and (found == junk).mean() > 0.995


def test_quality_keeps_prose_and_rejects_junk(spark):
    random.seed(1)
    good = [prose(random.randrange(20, 200)) for _ in range(200)]
    bad = [" ".join([w] * 40) for w in WORDS] + [prose(60).upper().replace(" ", "!! ") for _ in range(15)] + [prose(60).replace(" ", "$$$ ") for _ in range(15)]
    rows = [(i, t, 7) for i, t in enumerate([*good, *bad, None, "", "Bread."])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(docs, fit_quality(docs)).orderBy("doc_id").collect()
    kept = [r.quality >= 0.5 for r in scored]
    assert len(kept) == len(rows) and all(kept[:200]) and np.mean(kept[200:245]) < 0.1 and kept[-1]
    assert [r.quality for r in score_quality(docs.limit(2), fit_quality(docs.limit(0))).collect()] == [0.5, 0.5]


def test_toxicity_of_unseen_texts(spark):
    random.seed(2)
    rows = []
    for i in range(600):
        text, toxic = prose(60).split(), i % 5 == 0
        for _ in range(4 * toxic):  # an invented insult in many forms, and a known one
            text.insert(random.randrange(60), random.choice(["grumpf" + random.choice(WORDS), "idiot"]))
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    held_out = score_toxicity(docs, model, into="score").where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in held_out]) > 0.97
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "x" * 50_000)], "doc_id long, text string")
    assert all(r.toxicity < 0.7 for r in score_toxicity(odd, model).collect())
    assert {r.toxicity for r in score_toxicity(odd, fit_toxicity(docs, docs.limit(0))).collect()} == {0.5}


def test_licence_notices(spark):
    random.seed(4)
    rows = [(i, f"{prose(50)}\n{text}\n{prose(50)}") for i, (_, text) in enumerate(NOTICES)]
    rows += [(100, prose(300)), (101, None), (102, ""), (103, "MIT"), (104, "LICENSED under the apache licence, version 2.0"), (105, "the licensed the licensed the " * 50)]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i, (name, _) in enumerate(NOTICES):
        assert (got[i].licence, got[i].similarity, got[i].licences[0].word) == (name, pytest.approx(1), 50)
    assert all(got[i].licence is None for i in (100, 101, 102, 103, 105))


def test_licence_similarity_is_the_dice_coefficient(spark):
    """The coefficient found, against every passage of every text compared word by word."""
    random.seed(7)
    notice = random.sample(WORDS, 12)
    pairs = lambda words: set(zip(words, words[1:]))
    rows = []
    for i in range(60):
        changed = list(notice)
        for _ in range(i % 4):  # words left out, put in or replaced
            at = random.randrange(1, len(changed) - 1)
            changed[at:at + random.randrange(2)] = random.choice([[], ["odd"], ["very", "odd"]])
        rows.append((i, " ".join(["before"] * (i % 3) + changed + ["after"] * (i % 5))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.similarity for r in scan_licences(docs, (("Own", " ".join(notice)),), least=0.7).collect()}
    found = 0
    for i, text in rows:
        words, wanted = text.split(), pairs(notice)
        starts = [k for k, pair in enumerate(zip(words, words[1:])) if pair in wanted]
        passages = []
        for start in starts:  # as many pairs as the notice has, up to the last common one
            end = max(k for k in starts if k < start + len(notice) - 1)
            own = pairs(words[start:end + 2])
            dice = 2 * len(own & wanted) / (len(own) + len(wanted))
            if dice >= 0.7:  # the passage with the most in common counts, the first one of equals
                passages.append((3 * len(own & wanted) - len(own), -start, dice))
        assert got[i] == (pytest.approx(max(passages)[2]) if passages else None), text
        found += len(passages) > 0
    assert 20 < found < 60


def test_licence_versions(spark):
    random.seed(5)
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    expected = [
        (["GPL-2.0"], header.format("General Public License", "2")),
        (["GPL-3.0"], header.format("General Public License", "3")),
        (["AGPL-3.0"], header.format("Affero General Public License", "3")),
        (["LGPL-2.1"], header.format("Lesser General Public License", "2.1")),
        (["GPL-3.0"], "This work is licensed under the GNU General Public License, version 3."),
        ([], "This work is licensed under the GNU General Public License, version 7."),
        (["CC-BY-SA-3.0"], "Licensed under CC BY-SA 3.0"),
        (["GPL-2.0", "MIT"], header.format("General Public License", "2") + prose(30) + " Released under the MIT License"),
        *(([name], text) for name, text in (*versioned_notices(), *full_texts())),
    ]
    rows = [(i, f"{prose(50)}\n{text}\n{prose(50)}") for i, (_, text) in enumerate(expected)]
    got = {r.doc_id: sorted(x.licence for x in r.licences) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: names for i, (names, _) in enumerate(expected)}
