"""Build API request URLs. Access keys are added at fetch time and never stored in a column."""

from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.dates import candidate_years
from civicmart.schemas import CENSUS_VARIABLES, SERIES
from civicmart.sources.census import NAME_HEADER
from civicmart.sources.responses import CENSUS

_FIPS_WIDTH = 5


@dataclass(frozen=True)
class Endpoints:
    """Base URLs and request parameters for the two APIs. The default hosts are placeholders."""

    regional_api: str = "https://regional.example/api/data/"
    census_api: str = "https://census.example/data"
    regional_dataset: str = "Regional"
    gdp_table: str = "GDP"
    rpp_table: str = "SARPP"
    line_code: int = 1
    census_dataset: str = "acs/acs1/profile"
    census_variables: tuple[str, ...] = (NAME_HEADER, *CENSUS_VARIABLES)

    def url(self) -> Column:
        """Build the URL for a ``dim_geo`` row, ``source`` and ``request_year``.

        The result is null if a required input is null.
        """
        digits = F.col("geo_fips").cast("string")
        fips = F.lpad(
            digits, F.greatest(F.length(digits), F.lit(_FIPS_WIDTH)), F.lit("0")
        )
        census_geo = F.concat("geo_level", F.lit(":"), F.col("geo_id").cast("string"))
        return self._url(self._table_of_series(), fips, census_geo)

    def area_url(self, table: Column | None = None) -> Column:
        """Build the URL for all geographies in an ``area``, given ``source`` and ``request_year``.

        Regional API requests use ``table``, which defaults to the table for the source's series.
        """
        area = F.col("area")
        county_filter = F.concat(
            F.lit("county:*&in=state:"), F.substring_index(area, ":", -1)
        )
        census_geo = F.when(area == "state", "state:*").otherwise(county_filter)
        table = self._table_of_series() if table is None else table
        return self._url(table, F.upper(area), census_geo)

    def _table_of_series(self) -> Column:
        source = F.col("source")
        return F.when(source == "gdp", self.gdp_table).when(
            source == "rpp", self.rpp_table
        )

    def _url(self, table: Column, regional_geo: Column, census_geo: Column) -> Column:
        year = F.col("request_year").cast("string")
        variables = ",".join(map(quote_plus, self.census_variables))
        census_url = F.concat(
            F.lit(f"{self.census_api}/"),
            year,
            F.lit(f"/{self.census_dataset}?get={variables}&for="),
            census_geo,
        )
        regional_url = F.concat(
            F.lit(f"{self.regional_api}?method=GetData"),
            F.lit(f"&datasetname={quote_plus(self.regional_dataset)}&TableName="),
            F.url_encode(table),
            F.lit(f"&LineCode={self.line_code}&Year="),
            year,
            F.lit("&GeoFips="),
            regional_geo,
            F.lit("&ResultFormat=json"),
        )
        return F.when(F.col("source") == CENSUS, census_url).otherwise(regional_url)


def with_area(geo: DataFrame) -> DataFrame:
    """Filter to states and counties, and add the ``area`` that batches them into one request.

    The area is ``state`` for all states, ``county:<state_id>`` (e.g. ``county:6``) for a state's
    counties, and ``county:none`` for counties without a state.
    """
    level = F.col("geo_level")
    state = F.coalesce(F.col("state_id").cast("string"), F.lit("none"))
    area = F.when(level == "state", "state").otherwise(
        F.concat(F.lit("county:"), state)
    )
    return geo.filter(level.isin("state", "county")).withColumn("area", area)


def with_sources(geo: DataFrame) -> DataFrame:
    """Explode each geography or area into one row per API ``source``."""
    return geo.withColumn("source", F.explode(F.lit([*SERIES, CENSUS])))


def with_attempts(df: DataFrame, run_time: datetime) -> DataFrame:
    """Explode each row into one row per candidate ``request_year``, numbered by ``attempt``."""
    attempts = [
        F.struct(F.lit(attempt).alias("attempt"), F.lit(year).alias("request_year"))
        for attempt, year in enumerate(candidate_years(run_time), start=1)
    ]
    return df.select("*", F.inline(F.array(*attempts)))
