"""Texts with the middle last against a version with plain strings."""

import hashlib
import random
import re

import pytest

from marketfold.llm.middle_filling import MiddleFilling, fill_in_middle, restore_texts


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[k:k + 8], 16) for k in range(0, 32, 8))
    n = len(units)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    spm = h4 % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output, text


def test_equals_plain_strings(spark):
    rnd = random.Random(4)
    pieces = ["word", "Mill", " ", "\n", "é", "漢字", "😀", "<", ">", "P>", "<S", "<M>", "7", "́", "\x00"]
    texts = ["".join(rnd.choices(pieces, [9, 9, 9, 2, 3, 2, 1, 1, 1, 1, 1, 0.2, 2, 1, 1], k=rnd.choice([0, 1, 2, 5, 30]))) for _ in range(600)]
    rows = list(enumerate(texts)) + [(None, "no id"), (None, None), (5, None), (5, texts[7]), (-3, "x" * 3_000_000 + " é" * 400_000), (9001, "<P>")]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, output string")
    found = [tuple(r) for r in restore_texts(fill_in_middle(docs)).collect()]
    assert sorted(found, key=repr) == sorted((expected(*r) for r in rows), key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert restore_texts(fill_in_middle(docs)).count() == 0


def test_marks_that_could_arise_by_chance_are_refused():
    with pytest.raises(ValueError):
        MiddleFilling(prefix="PRE")
    with pytest.raises(ValueError):
        MiddleFilling(prefix="<M>")
