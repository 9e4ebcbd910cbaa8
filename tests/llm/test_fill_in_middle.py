from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from keelson.llm.fill_in_middle import cut, fill_in_middle, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def test_cuts_fall_where_a_pattern_finds_units():
    rng = random.Random(2)
    signs = ["a", "Z", "zA", "@", "[", "`", "{", " ", "\0", "\x7f", "\x80", "é", "漢", "🎉", "words"]
    for _ in range(5000):
        text = "".join(rng.choices(signs, k=rng.randrange(40)))
        units, first, second = UNIT.findall(text), rng.getrandbits(32), rng.getrandbits(32)
        n = len(units)
        a, b = sorted((first % (n + 1), second % (n + 1)))
        assert cut(text, first, second) == (n, "".join(units[:a]), "".join(units[a:b]), "".join(units[b:]))


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n, prefix, middle, suffix = cut(text, first, second)
    if not text or re.search("<[PSM]>", text) or third % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if fourth % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, form, len(prefix), len(middle), output


def test_forms_and_round_trip(spark, odd_documents, no_documents):
    rows = [(i, text) for i, text in enumerate(["two words", "<P", "S>漢 字<", "a <M> b", "é\n🎉 x" * 50, "<<S", "x"] * 40)]
    for docs in (spark.createDataFrame(rows, "doc_id long, text string"), odd_documents):
        moved = fill_in_middle(docs)
        assert sorted(map(tuple, moved.collect()), key=repr) == sorted(
            (expected(r.doc_id, r.text) for r in docs.collect()), key=repr)
        rebuilt = moved.select("doc_id", restored(F.col("output"), F.col("form")))
        assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=repr)
    assert fill_in_middle(no_documents).collect() == []
