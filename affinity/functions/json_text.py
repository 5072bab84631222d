"""Spark SQL expressions for strictly parsing one JSON object per line.

Spark's JSON reader accepts trailing content, expands an array of objects into multiple rows
and coerces any value to raw JSON text in a string field. These expressions avoid that leniency.
"""

from pyspark.sql.types import StructType

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
NUMBER_LITERAL = r"-?[0-9][0-9.eE+-]*+"
# Matches the parser's output for numbers that it normalizes instead of copying verbatim.
NORMALIZED_NUMBER_PATTERN = r'^(0|-?[0-9]+\.[0-9E-]+|"?-?Infinity"?)$'


def parse_with_envelope(line: str, schema: StructType) -> str:
    """Wrap a line in an envelope object and parse it to ``struct<record, closed>``.

    `record` is only set if the line starts with an object. The line has no trailing content if
    `closed` is set and the line also passes :func:`is_single_json_value`.
    """
    envelope = f"""concat('{{"record":', {line}, ',"closed":true}}')"""
    return f"from_json({envelope}, 'record {schema.simpleString()}, closed boolean', {STRICT_JSON_OPTIONS})"


def is_single_json_value(line: str) -> str:
    """Check that a line parses as one array element. No trailing content is valid in both an array and an object."""
    return f"json_array_length(concat('[', {line}, ']')) = 1"


def parse_tagged_fields(line: str) -> str:
    """Parse an object's top-level fields into a string map, prefixing every JSON string with ``s``.

    The tag distinguishes the string ``"12"`` from the number ``12``. Keys are tagged too.
    """
    tagged_json = f"""regexp_replace({line}, r'{STRING_LITERAL}', '"s$1"')"""
    return f"from_json({tagged_json}, 'map<string,string>')"


def get_json_type(tagged_value: str) -> str:
    """Return the JSON type of a value from :func:`parse_tagged_fields`."""
    return f"""CASE
        WHEN {tagged_value} IS NULL THEN 'null'
        WHEN startswith({tagged_value}, 's') THEN 'string'
        WHEN startswith({tagged_value}, '{{') THEN 'object'
        WHEN startswith({tagged_value}, '[') THEN 'array'
        WHEN {tagged_value} IN ('true', 'false') THEN 'boolean'
        WHEN {tagged_value} RLIKE '^-?[0-9]+$' THEN 'integer'
        ELSE 'float' END"""


def extract_raw_field(line: str, field_name: str) -> str:
    """Extract a string or numeric field, preserving numbers exactly as written."""
    next_number_pattern = rf'\G((?:{STRING_LITERAL}|[^"0-9-]++)*+)({NUMBER_LITERAL})'
    quoted_json = f"""regexp_replace({line}, r'{next_number_pattern}', '$1"$3"')"""
    return f"from_json({quoted_json}, '`{field_name}` string').`{field_name}`"


def extract_text_field(line: str, field_name: str, parsed: str) -> str:
    """Return a text field's `parsed` value, with numbers as written and null for booleans, objects and arrays.

    The line is only reparsed for the rare values that look like one of those types.
    """
    is_string = f"startswith({parse_tagged_fields(line)}['s{field_name}'], 's')"
    return f"""CASE
        WHEN {parsed} IN ('true', 'false') OR left({parsed}, 1) IN ('{{', '[') THEN IF({is_string}, {parsed}, NULL)
        WHEN octet_length({parsed}) < 32 AND {parsed} RLIKE r'{NORMALIZED_NUMBER_PATTERN}' THEN {extract_raw_field(line, field_name)}
        ELSE {parsed} END"""
