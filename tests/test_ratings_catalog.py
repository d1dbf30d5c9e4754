import pytest

from cinescope.plans import ingest
from cinescope.sources import dumps
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_titles_to_parquet_keeps_every_row(spark, request, data):
    source = request.getfixturevalue(data)
    assert_same_rows(ingest.titles_to_parquet(spark, source), source, ingest.TITLES_TO_PARQUET_SQL)


def test_titles_to_parquet_has_no_shuffle(spark, sf001, capsys):
    from cinescope.sources import typed
    raw = dumps.read_dump(spark, sf001, dumps.TITLES).select(*dumps.TITLE_COLUMNS)
    capsys.readouterr()
    typed.typed_titles(raw).explain()
    assert "Exchange" not in capsys.readouterr().out
