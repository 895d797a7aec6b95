"""The filter audit against running the filters one after the other in plain Python; all rows are made up for the tests."""

import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from viewerlens.llm.filter_audit import COPY, audit, text_failures

RNG = np.random.default_rng(3)


def fails(text, copied):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copied}


def made_texts():
    texts = [None, "", " ", "\n a b\t", "a", "é" * 40 + "A", "é" * 30 + "A", "a a a", "x | y"]
    for _ in range(60):
        words = RNG.choice([f"w{i}" for i in range(int(RNG.choice([30, 5000])))], int(RNG.choice([199, 200, 260])))
        texts.append((" " * int(RNG.integers(2)) + " ".join(words) + RNG.choice(["", "\n", " #", " SHOUTED " * 30])))
    return texts + texts[:40] + texts[9:20] * 5


def test_audit_equals_running_the_filters(spark):
    texts = made_texts()
    rows = [(i, t, [None, "", "en", "de"][int(RNG.integers(4))]) for i, t in enumerate(texts)]
    rows += [(rows[12][0], rows[12][1], "en"), (None, rows[12][1], "en"), (None, rows[12][1], "en"), (5, "another text", "de")]
    labels = [(i, int(RNG.integers(2)), int(RNG.integers(2))) for i in range(0, 90)] + [(3, 1, 0), (3, None, None), (None, 1, 1), (9999, 1, 1)]
    good, toxic = {d for d, q, _ in labels if q and d is not None}, {d for d, _, t in labels if t and d is not None}
    docs = [(d, part or "", fails(t, any((u or "") == (t or "") and e is not None and d is not None and e < d for e, u, _ in rows))) for d, t, part in rows]
    expected = []
    for part in {p for _, p, _ in docs}:
        here = [(d, f) for d, p, f in docs if p == part]
        total, lines = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                lost = [(d, f) for d, f in left if f[name]]
                left = [(d, f) for d, f in left if not f[name]]
                total[name] += len(lost)
                lines.append((part, "".join(order), step, len(left), len(lost), sum(f[name] for _, f in here) - len(lost),
                              sum(f[name] and sum(f.values()) == 1 for _, f in here), sum(d in good for d, _ in lost), sum(d in toxic for d, _ in lost)))
        expected += [(*line, total[line[1][line[2] - 1]]) for line in lines]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit(7) for c in ("part", "quality", "toxic", "docs")})
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("text", F.lit("clash"))
    failures = text_failures(F.coalesce("text", F.lit(""))) | {"E": COPY}
    assert sorted(map(tuple, audit(frame, table, failures).collect())) == sorted(expected)
    assert audit(frame.where("false"), table, failures).count() == 0
    assert {r.good_lost for r in audit(frame, table.where("false"), failures).collect()} == {0}
