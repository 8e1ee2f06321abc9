"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from telmart import jobs
from telmart.operators import reference_sql, reference_sql_names

from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, sample):
    data_dir = f"{data_root}/{sample}"
    df = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(reference_sql(name))
    exp_cols = [d[0] for d in expected.description]
    assert df.columns == exp_cols
    assert_same_rows(df.collect(), expected.fetchall(), name)
