import pytest

from tests.conftest import tables
from tests.oracle import assert_same, duck
from votegrid import jobs
from votegrid.plans import crosstab


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_voter_crosstab_matches_sql(spark, scale):
    d = tables(scale)
    assert_same(jobs.voter_crosstab(spark, d), duck(d), crosstab.VOTER_CROSSTAB_SQL,
                ordered=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_voter_crosstab_by_state_matches_sql(spark, scale):
    d = tables(scale)
    assert_same(jobs.voter_crosstab_by_state(spark, d), duck(d),
                crosstab.VOTER_CROSSTAB_BY_STATE_SQL, ordered=True)


def _keyed(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_crosstab_within_five_percent(spark, scale):
    d = tables(scale)
    keys = ["zip", "county", "precinct"]
    exact = _keyed(jobs.voter_crosstab(spark, d), keys)
    approx = _keyed(jobs.approx_voter_crosstab(spark, d), keys)
    assert exact.keys() == approx.keys()
    for k, row in exact.items():
        for col in crosstab.CELL_COLUMNS + ["total"]:
            e, a = row[col], approx[k][col]
            assert abs(a - e) <= 0.05 * e, (k, col, e, a)
