import pytest


def test_parquet_read_prunes_to_genres(spark, sf001, tmp_path):
    from cinescope.sources import dumps, storage, typed
    stored = typed.typed_titles(dumps.titles(spark, sf001).select(*dumps.TITLE_COLUMNS))
    folder = storage.write_parquet(spark, stored, str(tmp_path / "t"))
    plan = spark.read.parquet(folder).select("genres")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<genres:array<string>>" in plan
