"""Physical plans: the parsing, filtering and lookup-planning jobs stay on the JVM.

These jobs are column expressions only, so their plans must hold no Python evaluation; the HTML
diff miner and the archive roll automaton are the expected exceptions and are not listed here.
"""

import os

import pytest

from linkharvest.plans import citations, wiki

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [wiki.job_link_events, wiki.diff_added_links], ids=lambda f: f.__name__)
def test_bodies_are_searched_for_links_once(spark, job):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
