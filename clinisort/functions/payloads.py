"""Extract metrics from JSON task payloads, which may be malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _json_number_sql(payload: str, field: str) -> str:
    """Build SQL that extracts a numeric JSON field as a variant. Quoted numbers and booleans yield null.

    The parser ignores trailing content after the first value. To detect it, the payload is wrapped in an array with its
    own MD5 hash, which it cannot contain. The hash is the second element only if the payload is exactly one value.
    """
    parsed = f"""try_parse_json(concat('[', {payload}, ',"', md5({payload}), '"]'))"""
    is_single_value = f"try_variant_get({parsed}, '$[1]', 'string') = md5({payload})"
    value = f"try_variant_get({parsed}, '$[0].{field}')"
    return f"CASE WHEN {is_single_value} AND schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' THEN {value} END"


def count_field(payload: str, field: str) -> Column:
    """Extract the field as a bigint, or null if it is not an integer in the bigint range."""
    decimal_sql = f"try_cast({_json_number_sql(payload, field)} AS decimal(38,18))"
    return F.expr(
        f"transform(array({decimal_sql}), n -> IF(n % 1 = 0, try_cast(n AS bigint), NULL))[0]"
    )


def share_field(payload: str, field: str) -> Column:
    """The field rounded half-up to a decimal(6,4), or null unless it is a number that fits."""
    return F.expr(f"try_cast({_json_number_sql(payload, field)} AS decimal(6,4))")
