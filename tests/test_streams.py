"""Streaming jobs against their batch jobs, across several micro-batches and a restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from marketflow.plans import market, streams


def _split_by_landing(src: str, name: str, dest: str, parts: int, order: str) -> None:
    """Write ``name`` as ``parts`` files in landing order, so each file is one micro-batch."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(dest, f"{name}_{k}.parquet"))


def _keys(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_stream_bars_equal_batch_bars_across_batches_and_restart(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    source = tmp_path / "landing"
    source.mkdir()
    _split_by_landing(sf, "minute_candles", str(source), 3, "ingested_at")
    store = str(tmp_path / "store")

    first = streams.stream_bars(spark, sf, store=store, source_dir=str(source)).toPandas()
    again = streams.stream_bars(spark, sf, store=store, source_dir=str(source)).toPandas()
    batch = market.bars_of(spark, sf).toPandas()

    key = ["coin", "idx"]
    assert not first.duplicated(key).any()
    assert len(again) == len(first) == len(batch) > 0
    cols = list(batch.columns)
    a = first[cols].sort_values(key).reset_index(drop=True)
    b = batch[cols].sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_stream_candles_equal_batch_ingest_and_replay_adds_nothing(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    source = tmp_path / "landing"
    source.mkdir()
    _split_by_landing(sf, "kline_pages", str(source), 2, "fetched_at")
    store = str(tmp_path / "store")

    first = streams.stream_candles(spark, sf, store=store, source_dir=str(source))
    n_first = first.count()
    again = streams.stream_candles(spark, sf, store=store, source_dir=str(source))
    batch = market.ingest_kline_pages(spark, sf, store=str(tmp_path / "batch"))
    assert again.count() == n_first == batch.count() > 0
    assert sorted(_keys(first, ["coin", "open_time"])) == sorted(_keys(batch, ["coin", "open_time"]))


def test_bar_stream_resumes_from_stored_bars_each_batch(spark, tmp_path):
    """Made-up, in-order candles in five files; with no lateness allowance every micro-batch
    closes bars, so each batch resumes from the bars stored before it."""
    import datetime as dt
    import glob
    import shutil
    from decimal import Decimal

    import numpy as np
    from pyspark.sql import types as T

    from marketflow.operators import bars as B
    from marketflow.schemas import BAR_SCHEMA, CANDLE_COLUMNS, CANDLE_SCHEMA
    from marketflow.streaming import pipeline as P

    rng = np.random.default_rng(7)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for coin in ("AAA", "BBB", "CCC"):
        for m in range(300):
            qv = Decimal(int(rng.integers(0, 40_000)))
            price = Decimal(100 + m % 13)
            rows.append((coin, t0 + dt.timedelta(minutes=m), price, price + 1, price - 1, price,
                         Decimal(1), qv, 3, Decimal("0.5"), qv / 2,
                         t0 + dt.timedelta(minutes=m, seconds=30)))
    schema = T.StructType(CANDLE_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())])
    candles = spark.createDataFrame(rows, schema)
    source = tmp_path / "landing"
    source.mkdir()
    for k in range(5):
        lo, hi = t0 + dt.timedelta(minutes=60 * k), t0 + dt.timedelta(minutes=60 * (k + 1))
        part = str(tmp_path / f"part{k}")
        candles.where((candles.ingested_at >= lo) & (candles.ingested_at < hi)) \
            .coalesce(1).write.parquet(part)
        shutil.copy(glob.glob(f"{part}/*.parquet")[0], str(source / f"minute_candles_{k}.parquet"))

    stream = (spark.readStream.schema(schema).option("pathGlobFilter", "minute_candles*.parquet")
              .option("maxFilesPerTrigger", 1).parquet(str(source)))
    store = str(tmp_path / "store")
    q = P.candles_to_bars(stream, store, str(tmp_path / "checkpoint"), threshold=100000,
                          allowance=dt.timedelta(0))
    q.awaitTermination()
    P.close_bars(spark, store, threshold=100000)
    have = P.read_table(spark, f"{store}/bars", BAR_SCHEMA).toPandas()
    want = B.dollar_bars(candles.select(*CANDLE_COLUMNS), 100000).toPandas()
    key = ["coin", "idx"]
    have = have.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(want) > 20
    assert not have.duplicated(key).any()
    assert have[list(want.columns)].equals(want)


def _sorted_rows(df, keys):
    return df.orderBy(*keys).toPandas()


def _land_in_order(src: str, name: str, dest, parts: int, order: str) -> None:
    """``parts`` files whose modification times follow the landing order."""
    dest.mkdir()
    _split_by_landing(src, name, str(dest), parts, order)
    for k in range(parts):
        os.utime(dest / f"{name}_{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))


def test_feature_stream_equals_the_batch_table_and_reads_no_old_candles(spark, data_root, tmp_path):
    from pandas.testing import assert_frame_equal

    from marketflow.operators import features as FT

    sf = os.path.join(data_root, "sf0.01")
    _land_in_order(sf, "minute_candles", tmp_path / "landing", 4, "ingested_at")
    store = str(tmp_path / "store")
    run = lambda: streams.stream_features(spark, sf, horizons=(1, 2), store=store, source_dir=str(tmp_path / "landing"), batch_bytes=1)
    key = ["coin", "aggregation", "idx"]
    first = _sorted_rows(run(), key)
    want = _sorted_rows(FT.feature_table(market.bars_of(spark, sf), (1, 2)), key)
    assert len(want) > 0
    assert_frame_equal(first, want)
    assert_frame_equal(_sorted_rows(run(), key), want)
    assert len([d for d in os.listdir(f"{store}/begun") if d.startswith("batch=")]) == 4


def test_bar_stream_leaves_one_begun_bar_per_coin_instead_of_its_history(spark, tmp_path):
    """Made-up candles of a coin that trades too little to close a bar before its last candle."""
    import datetime as dt
    from decimal import Decimal

    from pyspark.sql import types as T

    from marketflow.schemas import BAR_SCHEMA, CANDLE_SCHEMA
    from marketflow.streaming import pipeline as P

    schema = T.StructType(CANDLE_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())])
    one, store = Decimal(1), str(tmp_path / "store")
    for k in range(3):
        times = [dt.datetime(2024, 3, 1) + dt.timedelta(minutes=100 * k + m) for m in range(100)]
        batch = spark.createDataFrame([("AAA", t, one, one, one, one, one, one, 1, one, one, t) for t in times], schema)
        P.bar_step(spark, batch, store, k, 1000, dt.timedelta(minutes=10))
        assert spark.read.parquet(f"{store}/candles/batch={k}").count() <= 110
    P.close_bars(spark, store, threshold=299)
    bar = P.read_table(spark, f"{store}/bars", BAR_SCHEMA).collect()
    assert [(b.open_time, b.end_time, b.volume) for b in bar] == [(dt.datetime(2024, 3, 1), times[-1], 300)]
    begun = spark.read.parquet(f"{store}/begun/batch=2").first()
    assert (begun.open_time, begun.volume, begun.trades) == (dt.datetime(2024, 3, 1), 290, 290)


def test_tick_stream_equals_batch_candles_across_batches_and_restart(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    _land_in_order(sf, "trade_ticks", tmp_path / "landing", 4, "received_at")
    store = str(tmp_path / "store")
    run = lambda: streams.stream_tick_candles(spark, sf, store=store, source_dir=str(tmp_path / "landing"), batch_bytes=1)
    key = ["coin", "open_time"]
    want = _sorted_rows(market.candles_from_ticks(spark, sf), key)
    assert len(want) > 0
    assert _sorted_rows(run(), key)[list(want.columns)].equals(want)
    assert _sorted_rows(run(), key)[list(want.columns)].equals(want)


def test_files_that_land_together_share_a_batch_whatever_their_order(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.01")
    _land_in_order(sf, "trade_ticks", tmp_path / "landing", 6, "received_at")
    for k in range(6):
        os.utime(tmp_path / "landing" / f"trade_ticks_{k}.parquet", (1_700_000_000 - k, 1_700_000_000 - k))
    store = str(tmp_path / "store")
    have = streams.stream_tick_candles(spark, sf, store=store, source_dir=str(tmp_path / "landing"))
    assert have.count() == market.candles_from_ticks(spark, sf).count() > 0
