"""SQL over named views, checked against the same question asked with the DataFrame API."""

from __future__ import annotations

import pytest

from flatlens.operators import market
from flatlens.plans import market as market_jobs
from flatlens.sources.views import sql_over_views
from tests.oracle import assert_same_rows

SELECTIONS = [
    market.ROOM_CHOICES,
    ("1", "3"),
    (market.FIVE_OR_MORE,),
    ("2", market.FIVE_OR_MORE),
    (),
]


@pytest.mark.parametrize("subset", ["sf0.01", "odd"])
@pytest.mark.parametrize("selection", SELECTIONS, ids=["all", "one-three", "five-plus", "two-five-plus", "none"])
def test_dashboard_sql_matches_dataframe_counts(spark, data_dir, subset, selection):
    folder = f"{data_dir}/{subset}"
    by_sql = market_jobs.district_counts_over_views(spark, folder, selection).collect()
    by_api = market_jobs.district_listing_counts(spark, folder, selection).collect()
    assert_same_rows(by_sql, by_api, "district counts")


def test_caller_sql_with_parameters_and_subquery(spark):
    people = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, None, 30), (3, None, 30)],
                                   "id INT, name STRING, score INT")
    teams = spark.createDataFrame([(1, "x"), (3, "y")], "id INT, team STRING")
    sql = """
        WITH scored AS (SELECT * FROM people WHERE score >= :min_score)
        SELECT s.id, t.team, s.score
        FROM scored s JOIN teams t ON s.id = t.id
        WHERE s.id IN (SELECT id FROM teams WHERE team <> :skip)
    """
    rows = sql_over_views(spark, sql, {"people": people, "teams": teams}, {"min_score": 5, "skip": "x"}).collect()
    assert sorted(tuple(r) for r in rows) == [(3, "y", 30), (3, "y", 30)]
