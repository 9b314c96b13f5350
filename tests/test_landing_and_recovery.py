"""Tables stored as folders, odd candles, interrupted writes, and complete registry rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketfold.operators.store import ParquetTable
from marketfold.runs import daily, learning
from marketfold.sources.equity import equity_bars, normalise_symbol
from marketfold.sources.klines import kline_bars, kline_bars_from_payloads, payload_rejects

DAY = 86_400_000


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_odd_candle_costs_no_other(spark):
    # Candles made up for the test.
    good = [f'[{k * DAY}, "1.5", 2, "1", "1.5e0", "10", 0]' for k in range(1, 4)]
    payloads = {
        "AUSDT": f"[{good[0]}, null, {good[1]}, {{\"a\": 1}}, 7, [1, 2], {good[2]}]",
        "BUSDT": f"[{good[0]}]xyz", "CUSDT": f"[{good[0]}, [", "DUSDT": "[]", "EUSDT": f"[{good[0]}]]",
        "GUSDT": f"[{good[0]}],[{good[1]}]", "HUSDT": "7", "IUSDT": None,
        "FUSDT": f'[{good[0]}, [{2 * DAY}, "NaN", "1", "1", "1", "1"], [{3 * DAY}, "1.5d", "1", "1", "1", "1"]]'}
    landed = spark.createDataFrame([(k, p, "1d", "20240101", 9, dt.datetime(2024, 1, 1), t) for k, (p, t) in enumerate(payloads.items())],
                                   "fetch_id long, pair string, interval string, end_date string, candle_limit int, fetched_at timestamp, payload string")
    bars = kline_bars_from_payloads(landed).groupBy("symbol").count()
    assert dict(map(tuple, bars.collect())) == {"A": 3, "F": 1}
    assert {r.symbol for r in payload_rejects(landed).collect()} == {"BUSDT", "CUSDT", "EUSDT", "GUSDT", "IUSDT"}


def test_white_space_around_symbols(spark):
    df = spark.createDataFrame([("abc\t",), ("\n ABC",), ("a bc ",)], "s string")
    assert [r[0] for r in df.select(normalise_symbol("s")).collect()] == ["ABC", "ABC", "A BC"]


def test_a_failed_change_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    schema = spark.createDataFrame([], "date date, symbol string, x double").schema
    table = ParquetTable(spark, str(tmp_path / "t"), schema, ["date", "symbol"], "date")
    table.create(spark.createDataFrame([(d, s, 1.0) for d in days for s in "ab"], schema))
    opened, before = table.read(), rows_of(table.read())
    batch = spark.createDataFrame([(days[0], "a", 2.0), (days[1], "c", 2.0)], schema)

    def lost(*_):
        raise OSError("executor lost")

    # half of the rows can't be computed
    broken = batch.withColumn("x", F.when(F.col("symbol") == "c", F.raise_error(F.lit("lost")).cast("double")).otherwise(F.col("x")))
    changes = [lambda: table.upsert(broken), lambda: table.replace_partition(days[1], broken.where("symbol = 'c'")), lambda: table.append(broken.where("symbol = 'c'"))]
    for change in changes:
        with pytest.raises(Exception, match="lost"):
            change()
        assert rows_of(table.read()) == before
    # all is written, but doesn't count yet
    with monkeypatch.context() as patched:
        patched.setattr(ParquetTable, "_commit", lost)
        for change in (lambda: table.upsert(batch), lambda: table.delete_keys(batch), lambda: table.replace_partition(days[0], batch.limit(0))):
            with pytest.raises(OSError):
                change()
            assert rows_of(table.read()) == before
    table.upsert(batch)
    after = sorted([r for r in before if r[:2] != (days[0], "a")] + [(days[0], "a", 2.0), (days[1], "c", 2.0)], key=str)
    assert rows_of(table.read()) == after and rows_of(opened) == before
    table.delete_keys(spark.createDataFrame([(days[1], s) for s in "abc"], "date date, symbol string"))
    assert rows_of(table.read()) == [r for r in after if r[0] != days[1]]
    used = {f.rsplit("/", 1)[0] for f in table.read().inputFiles()}
    unused = {f"file://{f}" for f in table.unused_folders()}
    assert unused and not used & unused


def test_two_writers_do_not_overwrite_each_other(spark, tmp_path, monkeypatch):
    schema = spark.createDataFrame([], "date date, symbol string").schema
    table = ParquetTable(spark, str(tmp_path / "t"), schema, ["date", "symbol"], "date")
    row = lambda s: spark.createDataFrame([(dt.date(2024, 1, 1), s)], schema)
    table.create(row("a"))
    seen = table._current()
    table.upsert(row("b"))
    monkeypatch.setattr(ParquetTable, "_current", lambda self: seen)
    with pytest.raises(RuntimeError):
        table.upsert(row("c"))
    monkeypatch.undo()
    assert [r[1] for r in rows_of(table.read())] == ["a", "b"]


def test_registered_models_keep_their_record(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    new = learning.model_register(spark, folder).orderBy(F.desc("registered_at")).first()
    record = json.loads(new.params)
    assert set(record["metrics"]) == {"accuracy", "precision", "recall", "f1", "roc_auc"}
    assert [x["name"] for x in record["input_schema"]] == [i.feature for i in new.inputs]
    assert set(record["input_example"]) == {i.feature for i in new.inputs}


def test_scores_come_from_the_registered_tree(spark, data_dir):
    found = learning.stock_tree_scoring(spark, f"{data_dir}/sf0.01")
    assert found.columns == ["date", "symbol", "type", "prediction"]
    rows = found.collect()
    assert rows and all(0 <= r.prediction <= 1 and r.type == "1" for r in rows)


def test_drift_counts_values_outside_the_fences(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    drift = learning.feature_drift(spark, folder)
    bounds = {r.feature: r for r in learning.iqr_bounds(spark, folder).collect()}
    stored = spark.read.parquet(f"{folder}/stock_feature.parquet").toPandas()
    stocks = [r for r in drift.collect() if r.type == "1"]
    assert len(stocks) == stored["date"].nunique() * len(bounds)
    for r in stocks[::97]:
        values = stored[stored["date"] == r.date.strftime("%Y%m%d")][r.feature]
        outside = ((values < bounds[r.feature].lower) | (values > bounds[r.feature].upper)).sum()
        assert (r.n_rows, r.n_outside) == (len(values), outside)


def test_backtest_agrees_with_the_live_flags(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    past = {(r.symbol, r.date): r for r in daily.stock_signal_backtest(spark, folder).collect()}
    live = daily.stock_signal_flags(spark, folder).collect()
    assert live and all(abs(past[r.symbol, r.date].prediction - r.prediction) < 1e-9 for r in live)
    coins = daily.coin_signal_flags(spark, folder).collect()
    assert coins and {r.type for r in coins} <= {"2", "3"} and {r.date for r in coins} == {dt.date(2024, 12, 31)}
