"""A strict ``from_json`` that requires the entire input to be valid JSON.

Plain ``from_json`` stops after the first value and returns partial results for malformed input,
so a truncated or corrupt response could be mistaken for a short one. This module wraps the text
in an outer object and accepts it only if the parser reaches the end of the wrapper without error.
The wrapper ends with a sentinel key, generated randomly per application, so the input cannot use
that key to close the wrapper early.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_KEY = uuid4().hex


def parse_json(text: Column, schema: str) -> Column:
    """Parse the text, returning null unless all of it is valid JSON matching ``schema``."""
    return _parse_wrapped_json(text, schema)["value"]


def is_json(text: Column) -> Column:
    """Check whether the entire text is valid JSON, regardless of schema."""
    return _parse_wrapped_json(text, "string").isNotNull()


def _parse_wrapped_json(text: Column, schema: str) -> Column:
    wrapped = F.concat(
        F.lit('{"frame":{"value":'), text, F.lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    parsed = F.from_json(wrapped, f"frame map<string,{schema}>, error string", _OPTIONS)

    def is_fully_parsed(result: Column) -> Column:
        reached_end = F.map_keys(result["frame"]) == F.lit(["value", _SENTINEL_KEY])
        return result["error"].isNull() & reached_end

    # Filtering a one-element array validates and returns the result without parsing twice.
    return F.get(F.filter(F.array(parsed), is_fully_parsed), 0)["frame"]
