"""Tests for extending the geography dimension using place names from the source data."""

from civicmart import plans
from civicmart.storage.warehouse import Warehouse
from tests.building import (
    make_geography,
    make_census_history_row,
    make_regional_history_row,
)
from tests.comparing import collect_sorted_rows


def test_links_geographies_only_on_unambiguous_name_matches(spark, land, warehouse_dir):
    state_names = {1: "Ash", 2: "Twin", 3: "Twin"}
    census_names = {
        10: "Kept, Ash",
        11: "Bare, Ash",
        20: "New, Upper, Ash *",
        21: "Lone, Ash",
        22: "Far, Twin",
    }
    census_names |= {23: "Same, Ash", 24: "Same, Ash", 25: None, 26: "Ash"}
    regional_names = {
        10_000: "Lone, Ash",
        1: "Bare, Ash*",
        2: "New, Upper, Ash",
        3: "Far, Twin",
        4: "Same, Ash",
    }
    data_dir = land(
        dim_state=[
            {"state_id": key, "state_name": name} for key, name in state_names.items()
        ],
        dim_geo=[
            make_geography(10, "county"),
            make_geography(11, "county", geo_fips=None),
        ],
        census_history=[
            *(
                make_census_history_row(key, 2022, geoname=name)
                for key, name in census_names.items()
            ),
            make_census_history_row(20, 2021, geoname="Earlier, Ash"),
            make_census_history_row(20, 2023, geoname=None),
        ],
        gdp_history=[
            make_regional_history_row(key, 2022, 1, geoname=name)
            for key, name in regional_names.items()
        ],
        rpp_history=[make_regional_history_row(1, 2022, 1, geoname="Outvoted, Ash")],
    )
    job_args = (spark, data_dir, warehouse_dir)
    first_run_rows, second_run_rows = (
        collect_sorted_rows(plans.extend_geography(*job_args)) for _ in range(2)
    )

    assert first_run_rows == [
        (10, 10_000, "Place 10", "county", 10, "kept"),
        (11, 1, "Place 11", "county", 11, "filled"),
        (20, 2, "New, Upper", "county", 1, "added"),
        (21, None, "Lone", "county", 1, "added"),
        (23, None, "Same", "county", 1, "added"),
        (24, None, "Same", "county", 1, "added"),
    ]
    assert second_run_rows == [(*row[:-1], "kept") for row in first_run_rows]
    assert dict(
        collect_sorted_rows(
            Warehouse(*job_args).read("geography_rejects"), "place", "reason"
        )
    ) == {
        **dict.fromkeys([3, 22], "unknown_state"),
        **dict.fromkeys([4, 23, 24], "ambiguous_name"),
        **dict.fromkeys([21, 26], "no_counterpart"),
        25: "no_name",
    }
