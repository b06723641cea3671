"""Every job that has expected-result SQL matches DuckDB running that SQL on the same tables."""

from importlib import resources

import pytest

from snaptrends.plans import jobs
from tests.compare import assert_same_rows, duck_frame, expected_sql
from tests.conftest import scale_dir

NAMES = sorted(p.name[:-4] for p in resources.files("snaptrends.operators").joinpath("sql").iterdir()
               if p.name.endswith(".sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, scale):
    store = scale_dir(scale)
    result = getattr(jobs, name)(spark, store)
    assert_same_rows(result, duck_frame(store, expected_sql(name)))
