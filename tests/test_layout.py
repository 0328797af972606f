from pathlib import Path

from loglens.operators import layout


def _files(path):
    return sorted(Path(path).glob("*.parquet"))


def test_rebalance_writes_even_files(spark, data_root, work):
    logs = spark.read.parquet(str(data_root / "sf0.01" / "request_logs.parquet"))
    layout.rebalance(logs, 8).write.parquet(f"{work}/even")
    sizes = [spark.read.parquet(str(p)).count() for p in _files(f"{work}/even")]
    assert len(sizes) == 8 and sum(sizes) == logs.count()
    assert max(sizes) - min(sizes) <= max(1, logs.count() // 100)


def test_compact_merges_without_shuffle(spark, data_root, work):
    logs = spark.read.parquet(str(data_root / "odd" / "request_logs.parquet"))
    logs.repartition(10).write.parquet(f"{work}/small")
    small = spark.read.parquet(f"{work}/small")
    merged = layout.compact(small)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    merged.write.parquet(f"{work}/merged")
    assert 1 <= len(_files(f"{work}/merged")) <= 5
    assert spark.read.parquet(f"{work}/merged").count() == logs.count()
