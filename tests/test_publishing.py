"""Test that republishing overwrites the previous output without affecting other data."""

import csv
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from civicmart import plans
from civicmart.errors import ConfigurationError
from civicmart.storage.catalog import CatalogLayer
from civicmart.storage.csv_export import CsvExport, format_for_csv
from civicmart.storage.database import SETTINGS_PREFIX, Database, open_database
from tests.awkward import EDGE_CASE_NAMES
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_publish_does_not_drop_existing_managed_table(spark, warehouse_dir):
    layer = CatalogLayer(spark, "shared", warehouse_dir)
    layer.create_if_absent()
    spark.range(3).write.saveAsTable("shared.theirs")
    with pytest.raises(ConfigurationError):
        layer.publish_table("theirs", spark.range(1))
    assert layer.read("theirs").count() == 3


def test_export_overwrites_previous_output_and_writes_standard_csv(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    export.replace(spark.createDataFrame([("earlier",)], "name string"))
    df = spark.createDataFrame(
        [(name, -0.0) for name in EDGE_CASE_NAMES], "name string, rate double"
    )
    export.replace(format_for_csv(df, {"rate": 2}))

    actual = []
    for path in Path(urlsplit(export.current_folder()).path).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            actual += [(row["name"], row["rate"]) for row in csv.DictReader(csv_file)]
    expected = sorted(
        ("NA" if name is None else name, "0.00") for name in EDGE_CASE_NAMES
    )
    assert sorted(actual) == expected
    assert collect_sorted_rows(export.read(df.columns)) == expected


@pytest.fixture
def database(spark, configure):
    """Yield an embedded database with the Spark session configured to use it."""
    with open_database(spark) as embedded_db:
        settings = {"url": embedded_db.url, **embedded_db.properties}
        configure(
            {f"{SETTINGS_PREFIX}.{name}": value for name, value in settings.items()}
        )
        yield embedded_db


def test_table_round_trips_through_database(spark, awkward_dir, database):
    plans.replace_table(spark, awkward_dir, name="gdp_history", in_database=True)
    scanned_df = plans.scan_table(
        spark, "no inputs", name="gdp_history", in_database=True
    )
    assert_same_rows(
        scanned_df, plans.scan_table(spark, awkward_dir, name="gdp_history")
    )


def test_database_uses_session_config_and_omits_credentials_from_repr(spark, configure):
    # The URL and password are dummy values for this test.
    settings = {
        "url": "jdbc:postgresql://db.example/mart",
        "password": "made-up",
        "connections": 9,
    }
    configure({f"{SETTINGS_PREFIX}.{name}": value for name, value in settings.items()})
    with open_database(spark) as database:
        assert database == Database(settings["url"], {"password": "made-up"}, 9)
        assert repr(database) == "Database(connections=9)"


def test_catalog_layer_is_created_in_warehouse_dir(spark, tmp_path):
    CatalogLayer(spark, "placed", str(tmp_path / "it's")).create_if_absent()
    assert spark.catalog.getDatabase("placed").locationUri.endswith(f"{tmp_path}/it's")
