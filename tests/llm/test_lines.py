"""Repeated lines, against a plain computation on texts made up for the tests."""

import random
import string
from collections import defaultdict

from gondola.llm.lines import drop_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(docs, least_chars, least_docs):
    """(lines, dropped, text) of each (doc_id, text)."""
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (text or "").split("\n")] for _, text in docs]
    holders = defaultdict(list)
    for row, (doc_id, _) in enumerate(docs):
        for key in {k for k in keys[row] if len(k) >= least_chars}:
            holders[key].append(doc_id)
    keeper = {k: max((i for i in ids if i is not None), default=None) for k, ids in holders.items() if len(ids) >= least_docs}
    out = []
    for (doc_id, text), own in zip(docs, keys):
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, own) if keeper.get(key, doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_lines_in_many_documents(spark):
    random.seed(3)
    pool = ["Home | About | Contact", " home | about | contact\t", "ÉTÉ À LA PLAGE", "été à la plage", "Été à la plage", "short", "", "  ", "All rights reserved.", "\r"]
    docs = [(i, "\n".join(random.choices(pool, k=random.randrange(1, 8)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "all rights reserved.\nALL RIGHTS RESERVED.\nend"), (103, "All rights reserved."), (None, "Home | About | Contact"),
             (99, "\n".join(["home | about | contact", "x" * 50_000] * 300))]
    # Columns whose names the operator uses itself.
    rows = [(doc_id, text, 7, "k", 1) for doc_id, text in docs]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, row string, id int")
    got = drop_repeated_lines(frame, least_chars=10, least_docs=4)
    assert got.columns == ["doc_id", "text", "row", "id", "n_lines", "n_dropped"]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=key) == sorted(expected(docs, 10, 4), key=key)
    assert {(r.row, r.id) for r in got.collect()} == {("k", 1)}


def test_lines_of_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_line_plan_stays_in_columns(spark):
    docs = spark.createDataFrame([(i, "a line that every one of these documents holds") for i in range(6)], "doc_id long, text string")
    got = drop_repeated_lines(docs)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert sorted((r.doc_id, r.n_dropped) for r in got.collect()) == [(i, int(i < 5)) for i in range(6)]
