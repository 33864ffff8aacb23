"""Which fields log lines carry, at any depth and with which types."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.json import is_json_object, object_fields
from clickwatch.functions.rows import keep_where
from clickwatch.operators.ingest import DEFAULT_INGEST, IngestSettings

# A JSON string, and one that is a field name. Nothing is tried twice, so long texts need no stack.
STRING = r'"(?:[^"\\]|\\.)*+"'
NAME = STRING + r"\s*+:"
# What stands for text and numbers in a line's form. A form has each of them also behind every name.
TEXT, NUMBER = "~", "#"
_FORM_PARTS = re.compile(f"({NAME}){TEXT}{NUMBER}|{TEXT}|{NUMBER}")
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def line_form(line: Column) -> Column:
    """A JSON text with its texts and numbers blanked: lines with the same fields and types have few forms."""
    no_text = F.regexp_replace(line, f"({NAME})|{STRING}", f"$1{TEXT}")
    return F.regexp_replace(no_text, f"({NAME}{TEXT})|-?[0-9][0-9.eE+-]*+", f"$1{NUMBER}")


def form_fields(form: str, without: tuple[str, ...] = ()) -> set[tuple[str, str]]:
    """``(path, type)`` of all fields of a :func:`line_form`, but for the top-level names ``without``.

    Names are joined by dots and array elements are called ``[]``. Of a
    repeated name the last value counts.
    """
    filled = _FORM_PARTS.sub(lambda m: m[1] or ('""' if m[0] == TEXT else "0"), form)
    found, open_values = set(), [((), json.loads(filled))]
    while open_values:
        above, value = open_values.pop()
        inner = value.items() if isinstance(value, dict) else (("[]", v) for v in value)
        for name, v in inner:
            path = (*above, name)
            if above or name not in without:
                # Half of a surrogate pair is no character; it becomes a question mark.
                found.add((".".join(path).encode("utf-8", "replace").decode(), _TYPES[type(v)]))
            if isinstance(v, (dict, list)):
                open_values.append((path, v))
    return found


def field_inventory(lines: DataFrame, value_col: str = "value", arrival_col: str = "arrived_at",
                    settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """Every field of the lines that are JSON objects, except the promoted ones, with each of its types.

    ``n_lines`` counts the lines that hold the field with that type, and
    ``first_arrived_at`` and ``last_arrived_at`` tell when such lines came.
    Lines are first counted by form, so each form is taken apart only once.
    """
    @F.pandas_udf("array<struct<path: string, json_type: string>>")
    def fields(forms: pd.Series) -> pd.Series:
        return forms.map(lambda form: [{"path": p, "json_type": t} for p, t in form_fields(form, settings.promoted)])

    line = F.col(value_col)
    objects = keep_where(lines.select(line.alias("line"), F.col(arrival_col).alias("at"),
                                      is_json_object(object_fields(line, [])).alias("is_object")), F.col("is_object"))
    forms = (objects.groupBy(line_form(F.col("line")).alias("form"))
             .agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")))
    return (forms.select(F.explode(fields("form")).alias("field"), "n", "first", "last")
            .groupBy("field.path", "field.json_type")
            .agg(F.sum("n").alias("n_lines"), F.min("first").alias("first_arrived_at"), F.max("last").alias("last_arrived_at")))
