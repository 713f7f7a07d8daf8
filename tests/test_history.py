"""The stored listing history and the batch job's named outputs.

All rows here are made up for the tests.
"""

import os

from marketlens import schemas
from marketlens.operators import listing_history as hist
from marketlens.plans import history
from tests.conftest import assert_same_rows
from tests.test_restarts import LISTING_ROWS, _ts


def _priced(app, price, day, hour=12):
    return (app, "GAME", 4.0, 1, "1M", "1+", "Paid", price, "Everyone", "Arcade", "May 1, 2018", "1.0",
            "4.1 and up", _ts(day, hour))


def test_history_merges_new_and_late_scrapes(spark, tmp_folder):
    first = [*LISTING_ROWS, _priced("Back", "$1", 1), _priced("Back", "$2", 3)]
    newer = [_priced("Back", "$2", 5), _priced("Back", "$1", 6), _priced("New", "$1", 6)]
    late = [_priced("Back", "$3", 2), _priced("Back", "$0", 3)]

    def merged(rows):
        listings = spark.createDataFrame(rows, schemas.LISTINGS)
        stored = history.maintain_listing_history(spark, listings, tmp_folder)
        assert_same_rows(stored, [tuple(r) for r in hist.versions(hist.tracked_snapshots(listings)).collect()])
        return sorted((r.valid_from.day, r.price) for r in stored.where("app = 'Back'").collect())

    assert merged(first) == [(1, "$1"), (3, "$2")]
    assert merged(first + newer) == [(1, "$1"), (3, "$2"), (6, "$1")]
    assert merged(first + newer + late) == [(1, "$1"), (2, "$3"), (3, "$0"), (5, "$2"), (6, "$1")]
    assert len(os.listdir(f"{tmp_folder}/versions")) == 3
