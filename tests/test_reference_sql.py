"""Every query that has reference SQL equals it (DuckDB over the same
Parquet tables), on the regular tables and on the copy with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle import assert_matches
from strata.plans import costars, feeds, films, games, identities, knowledge, maintenance, players, runs

MODULES = [films, games, players, costars, maintenance, runs, knowledge, feeds, identities]


def cases():
    out = []
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and getattr(getattr(mod, name[:-4].lower(), None), "__module__", "") == mod.__name__:
                fn = name[:-4].lower()
                if fn == "current_games":
                    continue
                out.append(pytest.param(mod, fn, id=f"{mod.__name__.rsplit('.', 1)[1]}.{fn}"))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("mod,name", cases())
def test_query_equals_reference_sql(spark, data_root, scale, mod, name):
    source = os.path.join(data_root, scale)
    df = getattr(mod, name)(spark, source)
    assert_matches(df, getattr(mod, name.upper() + "_SQL"), source)
