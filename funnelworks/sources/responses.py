"""Extract typed values from the tagged ``answers`` and ``variables`` of a form response.

An entry's ``type`` tag names the struct field that holds its value. Types are never coerced, so a
BMI sent as the text "26" is not a number. For duplicate names, the last entry is used.

Each array of structs is first projected into one array per field, such as ``_answers_tag``. This
lets nested schema pruning skip unused fields, including long free text.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    col,
    explode,
    get,
    lit,
    reverse,
    when,
)

# The path to the entry name in each array, and the value paths that differ from their type tag.
_NAME_PATHS = {"answers": "field.ref", "variables": "key"}
_VALUE_PATHS = {"choice": "choice.label", "choices": "choices.labels"}
_TYPE_TAGS = {
    "answers": ("boolean", "choice", "choices", "number", "text", "email"),
    "variables": ("number", "text"),
}

# Map each value column of a decoded field to the type tag that populates it.
_ANSWER_COLUMNS = {
    "bool_value": "boolean",
    "number_value": "number",
    "text_value": "choice",
    "labels": "choices",
}
_VARIABLE_COLUMNS = {"number_value": "number", "text_value": "text"}


class FormField(NamedTuple):
    """A reference to the last entry named ``name`` in ``entries``, with expected type ``tag``."""

    entries: str
    name: str
    tag: str


def answer_field(ref: str, tag: str) -> FormField:
    """Return a reference to the answer to question ``ref``."""
    return FormField("answers", ref, tag)


def variable_field(key: str, tag: str) -> FormField:
    """Return a reference to a variable computed by the form."""
    return FormField("variables", key, tag)


def with_fields(responses: DataFrame, fields: Mapping[str, FormField]) -> DataFrame:
    """Add a value column per field, null if the field is missing or has a different type tag."""
    entry_arrays, indices, values = {}, {}, {}
    for column, (array_col, name, tag) in fields.items():
        entry_arrays |= _build_entry_arrays(array_col, [tag])
        indices[column] = _last_entry_index(array_col, lit(name))
        values[column] = _get_entry_value(array_col, column, tag)
    decoded = (
        responses.withColumns(entry_arrays).withColumns(indices).withColumns(values)
    )
    return decoded.drop(*entry_arrays)


def decode_fields(responses: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate responses by token and return one typed row per named answer or variable."""

    def decode(array_col: str, kind: str, columns: Mapping[str, str]) -> DataFrame:
        entry_arrays = _build_entry_arrays(array_col, columns.values())
        values = (
            _get_entry_value(array_col, "place", tag).alias(name)
            for name, tag in columns.items()
        )
        return (
            responses.withColumns(entry_arrays)
            .select("token", *extra_cols, *entry_arrays)
            .dropDuplicates(["token"])
            .withColumn(
                "name", explode(array_distinct(f"_{array_col}_names_backwards"))
            )
            .where("name IS NOT NULL")
            .withColumn("place", _last_entry_index(array_col, col("name")))
            .withColumns({"kind": lit(kind), "tag": get(f"_{array_col}_tag", "place")})
            .select("token", *extra_cols, "kind", "name", "tag", *values)
        )

    variables = decode("variables", "variable", _VARIABLE_COLUMNS)
    answers = decode("answers", "answer", _ANSWER_COLUMNS)
    return answers.unionByName(variables, allowMissingColumns=True)


def extract_field_tags(
    responses: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``tag`` of each named answer and variable, and whether its tagged value is set.

    Responses are deduplicated by token, and each produces one extra row with a null ``kind``.
    The values themselves are dropped before the shuffle.
    """

    def build_metadata_expr(array_col: str, kind: str) -> str:
        when_clauses = " ".join(
            f"WHEN '{tag}' THEN entry.{_VALUE_PATHS.get(tag, tag)} IS NOT NULL"
            for tag in _TYPE_TAGS[array_col]
        )
        return f"""transform(coalesce(reverse({array_col}), array()), entry -> struct(
            '{kind}' AS kind, entry.{_NAME_PATHS[array_col]} AS name, entry.type AS tag,
            CASE entry.type {when_clauses} ELSE false END AS has_value)) AS {array_col}"""

    def build_dedup_expr(array_col: str) -> str:
        return f"filter({array_col}, (one, at) -> array_position({array_col}.name, one.name) = at + 1)"

    fields = build_metadata_expr("answers", "answer"), build_metadata_expr(
        "variables", "variable"
    )
    deduplicated = responses.selectExpr("token", *extra_cols, *fields).dropDuplicates(
        ["token"]
    )
    entries_expr = f"concat(array(NULL), {build_dedup_expr('answers')}, {build_dedup_expr('variables')})"
    return deduplicated.selectExpr(*extra_cols, f"inline({entries_expr})")


def _build_entry_arrays(array_col: str, tags: Iterable[str]) -> dict[str, Column]:
    return {
        f"_{array_col}_names_backwards": reverse(
            f"{array_col}.{_NAME_PATHS[array_col]}"
        ),
        f"_{array_col}_tag": col(f"{array_col}.type"),
        **{
            f"_{array_col}_{tag}": col(f"{array_col}.{_VALUE_PATHS.get(tag, tag)}")
            for tag in tags
        },
    }


def _last_entry_index(array_col: str, name: Column) -> Column:
    """Return the index of the last entry named ``name``, or an out-of-bounds index if absent."""
    names_col = f"_{array_col}_names_backwards"
    return (array_size(names_col) - array_position(names_col, name)).cast("int")


def _get_entry_value(array_col: str, index_col: str, tag: str) -> Column:
    return when(
        get(f"_{array_col}_tag", index_col) == tag,
        get(f"_{array_col}_{tag}", index_col),
    )
