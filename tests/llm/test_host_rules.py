"""Document measures against plain Python, and verdicts on hosts."""

import random
import re

from marketfold.llm.host_rules import HostRules, apply_host_rules, beta_prior

WORD = r"[^\x20\x09-\x0D]+"


def expected(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_of_odd_texts(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n ", "a", "a\na\n a\n\n", "é# <b>|\r\nß\x0b%\x85x", "x " * 40, "🙂 🙂\n🙂 🙂\n"]
    texts += [rnd.choice(" \n").join(rnd.choice("ab&ö") * rnd.randint(1, 2) for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    found = {r.doc_id: tuple(r)[1:6] for r in apply_host_rules(docs).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_hosts_with_many_failures_lose_their_documents(spark):
    good = " ".join(f"word{k}" for k in range(30))
    rows = [(i, good if i % 10 else "short", "fine") for i in range(200)]
    rows += [(1000 + i, "short" if i % 10 else good, "bad") for i in range(100)]
    rows += [(2000, good, "tiny"), (2001, "short", "tiny"), (2002, good, None), (None, good, "fine")]
    found = {r.doc_id: r for r in apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(found) == len(rows)
    assert found[1].kept and not found[0].kept and found[2002].kept and found[None].kept
    assert not found[1000].kept and not found[1000].base_failed
    assert found[2000].host_rate < 0.6 and found[2002].host_rate is None


def test_empty_table(spark):
    assert apply_host_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_prior_follows_the_variation_between_hosts():
    a, b = beta_prior(100, 10_000, 2_000, 1_000_000, 10_000 * 0.0015)
    assert a + b > 1e5 and abs(a / (a + b) - 0.2) < 1e-3
    a, b = beta_prior(100, 10_000, 2_000, 1_000_000, 10_000 * 0.05)
    assert 1 < a + b < 4 and HostRules().host_limit == 0.5
