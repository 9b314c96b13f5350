"""Quality rules of documents, and verdicts on the hosts they come from.

Every document is measured once.  A host is judged by how many of its documents
fail a rule; since small hosts have few documents, their failure rates are
shrunk towards the rate of all hosts with a beta prior fitted to the hosts
themselves.  A document is kept if it fails no base rule and no failure rate
of its host is above the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.llm import text_arrays as ta
from marketfold.llm.tables import Scratch

WINDOW = 8
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class HostRules:
    """Limits of the rules, and the highest failure rate at which a host's documents stay."""

    least_words: int = 20
    repeat_percent: int = 30
    symbol_percent: int = 25
    dup_line_percent: int = 50
    host_limit: float = 0.5

    def base_failed(self) -> Column:
        return (F.col("n_words") < self.least_words) | (100 * F.col("n_repeat_words") > self.repeat_percent * F.col("n_words"))

    def failures(self) -> dict[str, Column]:
        """Per rule, whether a document fails it."""
        return {
            "base": self.base_failed(),
            "symbols": 100 * F.col("n_symbols") > self.symbol_percent * F.col("word_chars"),
            "lines": 100 * F.col("n_dup_lines") > self.dup_line_percent * F.col("n_lines"),
        }


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that the text has more than once."""
    runs = ta.ngram_hashes(words, window)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    np.add.at(steps, again, 1)
    np.add.at(steps, again + window, -1)
    return int((np.cumsum(steps) > 0).sum())


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The measures of every whole text, beside the columns ``keep``."""
    def run(batches):
        for batch in batches:
            found = []
            for _, _, data, offsets in ta.text_blocks(batch.column(0)):
                words, bounds = ta.word_hashes(data, offsets, fold_case=False)
                lines, _, line_bounds = ta.line_hashes(data, offsets)
                rows = range(len(offsets) - 1)
                found.append(np.stack((
                    np.diff(bounds),
                    ta.per_text(~ta.SPACE[data] & (data & 0xC0 != 0x80), offsets),
                    ta.per_text(SYMBOLS[data], offsets),
                    np.diff(line_bounds),
                    [b - a - len(np.unique(lines[a:b])) for a, b in zip(line_bounds[:-1], line_bounds[1:])],
                    [repeated_words(words[bounds[k]:bounds[k + 1]]) for k in rows])))
            values = np.concatenate(found, axis=1) if found else np.zeros((len(MEASURES), 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(v.astype(np.int64)) for v in values)], [*keep, *MEASURES])

    kept = docs.select("text", *keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:]] + [f"{m} bigint" for m in MEASURES])
    return kept.mapInArrow(run, schema)


def beta_prior(hosts: int, n: float, failed: float, squares: float, spread: float) -> tuple[float, float]:
    """Beta parameters that fit the failure rates of hosts, by moments.

    ``n`` documents in ``hosts`` hosts, of which ``failed`` fail; ``squares`` is
    the sum of squared host sizes and ``spread`` that of size times squared
    distance between a host's rate and the common rate.  Without variation the
    common rate is taken as known.
    """
    rate = (failed + 0.5) / (n + 1)
    free = n - squares / n - (hosts - 1) if n else 0
    alike = (spread / (rate * (1 - rate)) - (hosts - 1)) / free if free > 0 else 0
    weight = 1 / min(max(alike, 1e-6), 0.5) - 1
    return rate * weight, (1 - rate) * weight


def judge_hosts(measured: DataFrame, rules: HostRules, host: str) -> DataFrame:
    """One row per host: its documents and shrunk failure rate of each rule."""
    failures = rules.failures()
    by_host = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"), *(F.sum(c.cast("long")).alias(r) for r, c in failures.items()))
    total = by_host.agg(F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n").cast("double")), *(F.sum(r) for r in failures)).first()
    hosts, n, squares, *failed = [x or 0 for x in total]
    spreads = by_host.agg(*(F.sum(F.col("n") * (F.col(r) / F.col("n") - F.lit((k + 0.5) / (n + 1))) ** 2)
                            for r, k in zip(failures, failed))).first()
    rates = []
    for rule, k, spread in zip(failures, failed, spreads):
        a, b = beta_prior(hosts, n, k, squares, spread or 0)
        rates.append(((F.col(rule) + a) / (F.col("n") + a + b)).alias(f"{rule}_rate"))
    return by_host.select(host, "n", *rates)


def apply_host_rules(docs: DataFrame, rules: HostRules = HostRules(), host: str = "source") -> DataFrame:
    """Measures, ``base_failed``, the highest failure rate of the host, and ``kept``, per row.

    A null or empty text has no words and fails.  A null host is no host: the
    base rules alone decide.  Repeated rows count as often as they occur.
    Columns of ``docs`` other than doc_id, text and ``host`` are ignored.
    """
    scratch = Scratch(docs.sparkSession, "host-rules")
    measured = scratch.write(measure(docs, ["doc_id", host]), "measures")
    hosts = judge_hosts(measured, rules, host)
    worst = F.greatest(*(F.col(f"{r}_rate") for r in rules.failures()))
    failed = rules.base_failed()
    return (measured.join(hosts.select(host, worst.alias("host_rate")), host, "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (F.coalesce("host_rate", F.lit(0.0)) <= rules.host_limit)).alias("kept"), "host_rate"))
