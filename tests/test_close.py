"""Tests for the nightly close on real directories, with failures injected at each step."""

import csv
import json
from pathlib import Path

import pytest

from cardflow.operators.rates import with_fixed_rate
from cardflow.plans.landed import discover_files
from cardflow.sources.landing import LandingFolders, classify_entries
from cardflow.sources.tables import read_table
from cardflow.streaming.curation import Curation
from cardflow.streaming.landing_load import LandingLoad
from tests.comparison import collect_sorted_rows
from tests.landing_zone import FIFTH, SIXTH, write_landing_file, records
from tests.made_up import LANDED_HEADER

COUNT_COLUMNS = [
    "files",
    "late_files",
    "records",
    "malformed",
    "rejected",
    "loaded",
    "archived",
]


@pytest.fixture
def landing(spark, tmp_path):
    root = tmp_path / "landing zone"
    write_landing_file(root, FIFTH, "a.csv", [*records(1, 1, None), "cut,short"])
    write_landing_file(root, FIFTH, "late.csv", records(9), days_late=1)
    write_landing_file(
        root,
        SIXTH,
        "b é.csv",
        records(2, header=["Till", "TILL", *LANDED_HEADER[::-1]], Till="t", TILL="T"),
    )
    return LandingFolders(spark, str(root))


def test_discover_files_filters_by_date_and_time_zone(landing):
    assert collect_sorted_rows(
        discover_files(landing.listing(), FIFTH), "path_suffix"
    ) == [("a.csv",)]
    assert collect_sorted_rows(
        discover_files(landing.listing(), FIFTH, "UTC"), "path_suffix"
    ) == [("late.csv",)]


@pytest.mark.parametrize("more", [0, 1000])
def test_reads_only_selected_files_regardless_of_file_count(landing, more):
    # Intentionally corrupt: decompressing this file would fail.
    write_landing_file(Path(landing.root), FIFTH, "other.csv.gz", ["not gzip"])
    for i in range(more):
        write_landing_file(
            Path(landing.root), FIFTH, f"{i}.csv", records(i), days_late=1
        )
    late_files_df = classify_entries(landing.listing()).filter("arrival = 'late'")
    assert landing.contents(late_files_df).lines.count() == 2 + 2 * more


def test_streaming_load_ingests_each_file_exactly_once(landing, tmp_path):
    def run_load():
        return LandingLoad(landing, str(tmp_path / "store")).run_once(
            landing.stream(files_per_batch=2)
        )

    run_load()
    write_landing_file(Path(landing.root), FIFTH, "old.csv", records(7), days_late=-400)
    load = run_load()
    assert collect_sorted_rows(load.result(), "user_id") == [
        (1,),
        (1,),
        (2,),
        (7,),
        (9,),
    ]
    assert collect_sorted_rows(load.result(), "transaction_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert load.quarantine.read().count() == 2
