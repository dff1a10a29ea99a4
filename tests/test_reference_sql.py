"""Each job with reference SQL returns the same rows as the SQL, on two data sets."""

import pytest

from pulsekit.plans import jobs, reference_sql

from .compare import duck, rows_of, same

NAMES = sorted(reference_sql.available())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    import os

    from .conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    got = rows_of(getattr(jobs, name)(spark, data_dir))
    want = duck(data_dir, reference_sql.load(name))
    same(got, want)
