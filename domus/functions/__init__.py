"""Column expressions used across the jobs.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation and works the
same on batch and streaming frames.
"""

from domus.functions.text import (
    integer_text,
    number_text,
    id_param,
    yes_flag,
    yes_no_flag,
    boolean_text,
    timestamp_text,
    parse_timestamp_text,
    decimal_text,
    json_fields,
)
from domus.functions.listing import (
    unit_price,
    unit_price_or_zero,
    construction_year,
    price_from_unit,
    active,
)
from domus.functions.codes import computed_once, uuid_from_key, same_value

__all__ = [
    "integer_text",
    "number_text",
    "id_param",
    "yes_flag",
    "yes_no_flag",
    "boolean_text",
    "timestamp_text",
    "parse_timestamp_text",
    "decimal_text",
    "json_fields",
    "unit_price",
    "unit_price_or_zero",
    "construction_year",
    "price_from_unit",
    "active",
    "uuid_from_key",
    "same_value",
    "computed_once",
]
