"""Parse JSON Lines against a declared schema without type coercion or data loss.

Spark's reader drops keys that are not in the schema and coerces any value to a string where a string is declared.
To detect both cases, each line is also parsed as a variant and validated recursively against the schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

# String literals for the non-finite values that JSON numbers cannot represent.
NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

_ISSUES_TYPE = "array<struct<path: string, json: string, fault: string>>"


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column, adding the parsed ``record``, its ``extras`` and a ``reason`` if it is invalid.

    ``schema`` may nest structs and arrays of strings, integers, doubles and booleans. Any value may be null or absent.
    ``extras`` maps the path of every key not in the schema, at any depth, to its JSON value. Paths are JSON
    pointers without the leading slash, such as ``job/level`` or ``contacts/0/primary``.

    A line is valid only if it is exactly one UTF-8 JSON object with no duplicate keys and with values of the
    declared types. Otherwise ``reason`` lists every invalid value, and ``record`` and ``extras`` are null.
    """
    # The parser stops after the first value. To detect trailing content, wrap the line in an array that must end
    # with a sentinel: the line's own hash.
    sentinel = F.xxhash64("line").cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(","), sentinel, F.lit("]"))
    ).try_cast("array<variant>")

    def validate_line(values: Column) -> Column:
        is_well_formed = (
            (F.array_size(values) == 2)
            & (F.to_json(F.get(values, 1)) == sentinel)
            & ~_is_null(F.get(values, 0))
        )
        return F.when(
            is_well_formed, _collect_issues(F.get(values, 0), schema, None)
        ).otherwise(_error_issues(None, "is not valid JSON"))

    issues = F.when(
        F.is_valid_utf8("line"), _evaluate_once(wrapped, validate_line)
    ).otherwise(_error_issues(None, "is not UTF-8"))
    validated_df = lines_df.withColumn("_notes", issues)
    reason = F.nullif(F.array_join(F.col("_notes")["fault"], "; "), F.lit(""))
    parsed_columns = {
        "record": F.from_json("line", schema),
        "extras": F.map_from_arrays("_notes.path", "_notes.json"),
    }
    valid_columns = {
        name: F.when(reason.isNull(), column) for name, column in parsed_columns.items()
    }
    return validated_df.withColumns(valid_columns | {"reason": reason}).drop("_notes")


def _collect_issues(
    value: Column, expected_type: DataType, path: Column | None
) -> Column:
    """Return the unknown keys and type errors found by validating the variant ``value`` against ``expected_type``."""
    match expected_type:
        case StructType():
            issues = _evaluate_once(
                value.try_cast("map<string, variant>"),
                lambda fields: _collect_object_issues(fields, expected_type, path),
            )
            issues = F.coalesce(issues, _error_issues(path, "is not an object"))
        case ArrayType():
            items = value.try_cast("array<variant>")
            element_type = expected_type.elementType
            issues = F.transform(
                items,
                lambda item, index: _collect_issues(
                    item, element_type, _child_path(path, index.cast("string"))
                ),
            )
            issues = F.coalesce(F.flatten(issues), _error_issues(path, "is not a list"))
        case _:
            type_error = _error_issues(path, f"is not {expected_type.simpleString()}")
            issues = F.when(
                _matches_type(value, expected_type), _empty_issues()
            ).otherwise(type_error)
    return F.when(_is_null(value), _empty_issues()).otherwise(issues)


def _collect_object_issues(
    fields: Column, schema: StructType, path: Column | None
) -> Column:
    unknown_entries = F.filter(
        F.map_entries(fields), lambda entry: ~entry["key"].isin(schema.names)
    )
    extras = F.transform(
        unknown_entries,
        lambda entry: _issue_struct(
            _child_path(path, entry["key"]), F.to_json(entry["value"]), F.lit(None)
        ),
    )
    field_issues = (
        _collect_issues(
            fields[field.name], field.dataType, _child_path(path, F.lit(field.name))
        )
        for field in schema
    )
    return F.concat(extras.cast(_ISSUES_TYPE), *field_issues)


def _matches_type(value: Column, expected_type: DataType) -> Column:
    actual_type = F.schema_of_variant(value)
    match expected_type:
        case StringType() | BooleanType():
            return actual_type == expected_type.simpleString().upper()
        case IntegralType():
            return (actual_type == "BIGINT") & value.try_cast(expected_type).isNotNull()
        case DoubleType():
            is_non_finite = (actual_type == "STRING") & value.try_cast("string").isin(
                *NON_FINITE_LITERALS
            )
            return actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") | is_non_finite
    raise TypeError(f"JSON has no values of type {expected_type.simpleString()}")


def _child_path(path: Column | None, key: Column) -> Column:
    escaped_key = F.replace(
        F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    return escaped_key if path is None else F.concat(path, F.lit("/"), escaped_key)


def _issue_struct(path: Column, json: Column, error: Column) -> Column:
    return F.struct(path.alias("path"), json.alias("json"), error.alias("fault"))


def _error_issues(path: Column | None, message: str) -> Column:
    location = F.lit("the line") if path is None else path
    return F.array(
        _issue_struct(location, F.lit(None), F.concat(location, F.lit(f" {message}")))
    ).cast(_ISSUES_TYPE)


def _empty_issues() -> Column:
    return F.array().cast(_ISSUES_TYPE)


def _is_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
