"""Extract JSON object values with their original formatting.

Spark's parser reformats non-string values: 1.50 becomes 1.5, -0 becomes 0, 1e400 becomes
"Infinity", and objects and arrays lose their whitespace and escapes.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flat objects and arrays of plain strings and integers, written without whitespace, round-trip unchanged.
_CANONICAL_SCALAR_PATTERN = r'(?:"[ !#-\[\]-\ud7ff]*+"|-?[1-9]\d*+|0|true|false|null)'
_CANONICAL_CONTAINER_PATTERN = rf"[\[{{](?:{_CANONICAL_SCALAR_PATTERN}[,:]?)*+[\]}}]"
_REFORMATTED_VALUE_PATTERN = (
    rf"\s*+:\s*+(?:-0|-?\d++[.eE]|(?=[\[{{])(?!{_CANONICAL_CONTAINER_PATTERN}))"
)

# A token is a bracket, a comma, or the text between two such delimiters. String literals are never split.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)++|[\[\]{{}},]'
_KEY_PATTERN = rf"^\s*+({_STRING_PATTERN})\s*+:"

# Nesting depth after each token, computed as a prefix sum whose stride doubles on each pass.
_TOKEN_DEPTHS_SQL = """aggregate(
    sequence(0, int(log2(size(tokens)))),
    transform(tokens, token -> int(token IN ('{', '[')) - int(token IN ('}', ']'))),
    (sums, power) -> transform(sums, (sum, at) -> sum + zeroifnull(get(sums, at - shiftleft(1, power))))
)"""

# Object members in reverse order. Top-level commas become a control character that never occurs in valid JSON.
_MEMBERS_SQL = rf"""reverse(split(array_join(zip_with(tokens, {_TOKEN_DEPTHS_SQL}, (token, depth) ->
    CASE WHEN depth = 0 THEN '' WHEN depth = 1 AND token IN ('{{', ',') THEN '\u0001' ELSE token END
), ''), '\u0001'))"""

# Each member's name and raw value text. The text is null for string and null values.
_NAMED_MEMBERS_SQL = rf"""transform({_MEMBERS_SQL}, member -> named_struct(
    'name', get_json_object(concat('[', regexp_extract(member, r'{_KEY_PATTERN}'), ']'), '$[0]'),
    'text', nullif(regexp_extract(member, r'(?s){_KEY_PATTERN}\s*+(?!"|null)(.*\S)', 2), '')
))"""


def preserve_raw_json_values(
    json_col: str, parsed_col: str, fields: Sequence[str], other_fields: Sequence[str]
) -> Column:
    """Return the struct ``parsed_col`` with ``fields`` restored to their raw text from ``json_col``.

    The struct consists of ``fields``, whose names must be lowercase, and ``other_fields``, which pass
    through unchanged. Tokenizing the JSON is slow, so it runs only in the rare case that a parsed value
    looks reformatted and its key, or any key containing escapes, may precede a value that Spark reformats.
    """

    def looks_reformatted(field: str) -> str:
        value = f"{parsed_col}.{field}"
        is_decimal = rf"{value} < ':' AND contains({value}, '.') AND {value} RLIKE r'^-?\d++\.\d++(?:E|$)'"
        starts_with_delimiter = " OR ".join(
            f"startswith({value}, '{char}')" for char in '{["'
        )
        return f"({starts_with_delimiter} OR {value} = '0' OR {is_decimal})"

    def needs_restore(field: str) -> str:
        return rf"""{looks_reformatted(field)} AND ({json_col} RLIKE r'"{field}"{_REFORMATTED_VALUE_PATTERN}' OR {json_col} RLIKE r'\\u00[67]')"""

    def restore_field(field: str) -> str:
        raw_value = (
            f"get(members, int(array_position(members.name, '{field}')) - 1).text"
        )
        return f"coalesce({raw_value}, {parsed_col}.{field}) AS {field}"

    members_sql = f"transform(array(regexp_extract_all({json_col}, r'{_TOKEN_PATTERN}', 0)), tokens -> {_NAMED_MEMBERS_SQL})"
    fields_sql = ", ".join(
        [
            *map(restore_field, fields),
            *(f"{parsed_col}.{name} AS {name}" for name in other_fields),
        ]
    )
    restored_sql = f"transform({members_sql}, members -> struct({fields_sql}))[0]"
    any_needs_restore = " OR ".join(["false", *map(needs_restore, fields)])
    return F.expr(f"if({any_needs_restore}, {restored_sql}, {parsed_col})")
