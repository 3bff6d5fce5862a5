"""Column expressions for respondent eligibility, answer validation and the two trust metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart import codebook
from civicmart.functions.logic import first_matching_label
from civicmart.functions.numbers import rounded_ratio

TRUST_AGG_COLUMNS = ("respondents", "trust_sum", "trusting")


def has_no_concern() -> Column:
    """Check that fieldwork flagged no concern about the respondent's eligibility."""
    return F.col(codebook.CONCERN) == codebook.NO_CONCERN


def is_serious() -> Column:
    """Check that the respondent did not report answering carelessly."""
    return F.col(codebook.SERIOUSNESS).isin(*codebook.SERIOUS_CODES)


def is_on_scale(name: str) -> Column:
    """Check that the coded column is within its response scale."""
    return F.col(name).between(*codebook.SCALES[name])


def is_credible() -> Column:
    """Check that the row is usable for any survey item, with or without a trust answer."""
    return has_no_concern() & is_serious()


def is_eligible() -> Column:
    """Check that the row counts toward trust metrics. A null in any condition excludes it."""
    return is_credible() & is_on_scale(codebook.TRUST)


def is_trusting() -> Column:
    """Check that the respondent trusts the government always or most of the time."""
    return F.col(codebook.TRUST).isin(*codebook.TRUSTING_CODES)


def has_valid_weight() -> Column:
    """Check that the sample weight is finite and positive. Spark orders NaN above infinity."""
    return (F.col("sample_weight") > 0) & (F.col("sample_weight") < float("inf"))


def is_valid_answer(code: Column) -> Column:
    """Check that the code is an answer rather than a refusal or other missing-value code."""
    return code.between(*codebook.ANSWER_RANGE)


def answer_or_null(name: str) -> Column:
    """Return the coded answer, or null if it is outside the column's response scale."""
    return F.when(is_on_scale(name), F.col(name))


def res_state() -> Column:
    """Return the raw state-of-residence code, so unknown and missing codes stay visible."""
    return F.col(codebook.HOME_STATE).alias("res_state")


def age_band() -> Column:
    """Bucket age into ``18-34``, ``35-64`` or ``65+``; null if missing or under 18."""
    age = F.col(codebook.AGE)
    return first_matching_label(
        {"65+": age >= 65, "35-64": age >= 35, "18-34": age >= 18}
    )


def trust_aggregates() -> list[Column]:
    """Return additive aggregates for eligible rows, named as in ``TRUST_AGG_COLUMNS``."""
    return [
        F.count("*").alias("respondents"),
        F.sum(codebook.TRUST).alias("trust_sum"),
        F.count_if(is_trusting()).alias("trusting"),
    ]


def merge_trust_aggregates() -> list[Column]:
    """Return expressions that roll up trust aggregates to a coarser grain."""
    return [F.sum(name).alias(name) for name in TRUST_AGG_COLUMNS]


def mean_trust() -> Column:
    """Compute the mean answer from trust aggregates, to two places. Higher means less trust."""
    return rounded_ratio(F.col("trust_sum"), F.col("respondents"))


def trust_metrics() -> list[Column]:
    """Compute the mean answer and share of trusting respondents (0 to 1) from trust aggregates."""
    return [
        mean_trust().alias("avg_trust_in_gov"),
        rounded_ratio(F.col("trusting"), F.col("respondents")).alias(
            "perct_trust_in_gov"
        ),
    ]
