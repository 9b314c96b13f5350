"""Removal of repeated passages against plain Python."""

import random

from marketfold.llm.line_windows import remove_repeated_passages


def expected(rows):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        pieces, lines = (text or "").split("\n"), []
        for k, piece in enumerate(pieces):
            piece += "\n" * (k < len(pieces) - 1)
            if piece.strip(" \t\n\r\x0b\x0c") or not lines:
                lines.append(piece)
            else:
                lines[-1] += piece
        if lines and not lines[0].strip(" \t\n\r\x0b\x0c"):
            lines[:2] = ["".join(lines[:2])]
        keys = [x.strip("\n").split("\n")[0] if i else next((y for y in x.split("\n") if y.strip()), "") for i, x in enumerate(lines)]
        if not any(k.strip() for k in keys):
            result.append((doc_id, 0, 0, text or ""))
            continue
        drop = set()
        for i in range(max(len(keys) - 2, 1)):
            window = tuple(keys[i:i + 3])
            if window in seen:
                drop |= set(range(i, i + len(window)))
            seen.add(window)
        result.append((doc_id, len(keys), len(drop), "".join(x for i, x in enumerate(lines) if i not in drop)))
    return result


def test_later_occurrences_go(spark):
    rnd = random.Random(8)
    passages = [[f"line {rnd.randint(0, 60)}é" for _ in range(rnd.randint(1, 6))] for _ in range(12)]
    rows = [(i, "\n".join(line for _ in range(rnd.randint(0, 5)) for line in rnd.choice(passages) + [""] * rnd.randint(0, 1))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "a\nb\nc"), (104, "a\nb\nc\n"), (105, "\n a\nb\nc\nd")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_lines string")
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == expected(rows)


def test_copies_of_a_row_and_null_ids_stay(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, remove_repeated_passages(docs).collect()), key=str) == [(1, 3, 0, "a\nb\nc")] * 2 + [(None, 3, 0, "a\nb\nc")]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def left(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    return [r.text for r in sorted(remove_repeated_passages(docs).collect())]


def test_repeated_sentences_within_lines_go(spark):
    passage = "The mill stands by the river. Its wheel has not turned for years! Who would repair it now?"
    first = f"A walk through the valley. {passage} Nobody knows."
    assert left(spark, first, f"Notes of a traveller. {passage}\nThe next day it rained.", f"{passage} And so on it went.", passage) == [
        first, "Notes of a traveller. \nThe next day it rained.", "And so on it went.", ""]


def test_copies_of_short_texts_go(spark):
    assert left(spark, "one line", "one line", "two\nlines", "two\nlines", "lines", "one line\nlines") == [
        "one line", "", "two\nlines", "", "lines", "one line\nlines"]


def test_initials_are_no_passage(spark):
    texts = ["Written by J. R. R. Miller in spring.", "Seen by J. R. R. Baker in autumn. It was a good year. All were glad of it."]
    assert left(spark, *texts) == texts


def test_the_text_before_does_not_move_cuts(spark):
    text = " Seen in early May. It was a good year. All were glad of it."
    assert left(spark, text, "A stop.", f"{text} The end came late.") == [text, "A stop.", "The end came late."]


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc"), (2, "x\ny\nz"), (2, "x\ny\nz"), (3, "x\ny\nz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in remove_repeated_passages(docs).collect()) == [
        (1, "a\nb\nc"), (2, ""), (2, "x\ny\nz"), (2, "x\ny\nz"), (3, "")]
