"""License notices in odd surroundings, and the alignment itself."""

import random

from marketfold.llm.license_scan import align, increasing_run, scan_licenses
from marketfold.llm.license_texts import LICENSES


def test_notices(spark):
    noise = " ".join(f"n{k}" for k in range(500))
    mit = LICENSES["MIT"].split()
    rows = [(1, f"{noise} Released under\nthe MIT license! {noise} released under the MIT license."), (2, noise), (3, None), (4, ""),
            (5, noise + " " + " ".join(w for k, w in enumerate(mit) if k % 12) + " " + noise), (6, " ".join(mit[:40])),
            (7, "license MIT the under released"), (None, "Licensed under CC BY-NC 4.0.")]
    found = {(r.doc_id, r.license): r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {(1, "MIT statement"), (5, "MIT"), (None, "CC-BY-NC-4.0 statement")}
    assert found[1, "MIT statement"].coverage == 1 and found[1, "MIT statement"].first_word == 500
    assert 0.8 < found[5, "MIT"].coverage < 1
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_alignment_is_in_order_and_equal():
    rnd = random.Random(2)
    for _ in range(200):
        a, b = ([rnd.randint(0, 30) for _ in range(rnd.randint(0, 25))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert align([1, 2, 3, 4], [9, 1, 2, 8, 3, 4, 7]) == [(0, 1), (1, 2), (2, 4), (3, 5)]
    assert [[3, 1, 2, 5, 4][i] for i in increasing_run([3, 1, 2, 5, 4])] == [1, 2, 4]


def test_reserved_rights(spark):
    rows = [(1, "A tale of two mills.\nAll rights reserved."), (2, "All seats are reserved by rights.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, "All rights reserved", 1.0, 5, 7)]


def test_licenses_of_one_family_are_told_apart(spark):
    notices = {
        "Licensed under CC BY 4.0": {"CC-BY-4.0 short statement"},
        "Licensed under CC BY-SA 4.0": {"CC-BY-SA-4.0 short statement"},
        "Licensed under CC BY-NC 4.0": {"CC-BY-NC-4.0 statement"},
        "Licensed under CC BY-ND 4.0": set(),
        "Licensed under the Mozilla License, Version 2.0": set(),
        "Licensed under the Mozilla Public License, Version 2.0": {"MPL-2.0 statement"},
        "Licensed under the Apache License, Version 1.1": set(),
        "This work is licensed under the GNU General Public License, version 2": {"GPL-2.0 statement"},
        "This work is licensed under the GNU Lesser General Public License, version 3": {"LGPL-3.0 statement"},
        "This work is licensed under the GNU Affero General Public License, version 3": {"AGPL-3.0 statement"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0 statement"},
        "released under the Sony license": set(),
        "released under the MIT license": {"MIT statement"},
        LICENSES["GPL"].replace("GNU General", "GNU Affero General"): set(),
    }
    texts = list(notices)
    rows = [(k, f"Notes on mills. {text}. Printed in spring.", "x") for k, text in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert {text: {r.license for r in found if r.doc_id == k} for k, text in enumerate(texts)} == notices


def test_every_known_text_is_found_in_a_long_one(spark):
    noise = " ".join(f"n{k}" for k in range(20_000))
    rows = list(enumerate(f"{noise} {text} {noise}" for text in LICENSES.values()))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(k, name) for k, name in enumerate(LICENSES)} <= {(r.doc_id, r.license) for r in found if r.coverage == 1}
