"""Jobs that fit statistical models from bounded-size aggregates computed in Spark."""

from civicmart.models.bootstrap import trust_bootstrap_intervals
from civicmart.models.classifier import trust_classifier
from civicmart.models.clustering import county_clusters
from civicmart.models.components import attitude_components
from civicmart.models.imputation import impute_income_band
from civicmart.models.multilevel import (
    county_trust_multilevel,
    county_trust_poststratified,
)
from civicmart.models.panel import trust_change_model
from civicmart.models.raking import rake_survey_weights
from civicmart.models.regression import gdp_trend_forecast, trust_linear_model
from civicmart.models.shrinkage import county_trust_shrinkage

__all__ = [
    "attitude_components",
    "county_clusters",
    "county_trust_multilevel",
    "county_trust_poststratified",
    "county_trust_shrinkage",
    "gdp_trend_forecast",
    "impute_income_band",
    "rake_survey_weights",
    "trust_bootstrap_intervals",
    "trust_change_model",
    "trust_classifier",
    "trust_linear_model",
]
