"""Reading ad events as JSON objects with built-in Spark expressions.

A line is an event only when it is one JSON object, possibly surrounded by
JSON white space. Fields are read as text: a string without its quotes, a
number as written, null when the key is absent or holds JSON null. When a
key repeats, its last value wins, as in common JSON readers.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field and value of an object that is appended to each parsed line; a line cannot guess the value.
END, END_VALUE = "_end", uuid4().hex

# Strict JSON: single quotes, comments and other relaxations are rejected.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_fields(raw: Column | str, fields: Iterable[str]) -> Column:
    """Parse ``raw`` once; read the result with :func:`is_json_object` and :func:`field_text`.

    A parser stops behind the first object and would accept whatever follows
    it. So the line is read as a list that ends with a known object: only a
    line that is exactly one object gives a list of two with that end.
    """
    schema = ", ".join(f"`{n}` STRING" for n in [*fields, END])
    listed = F.concat(F.lit("["), _as_col(raw), F.lit(f',{{"{END}":"{END_VALUE}"}}]'))
    return F.from_json(listed, f"array<struct<{schema.replace(' STRING', ': STRING')}>>", JSON_OPTIONS)


def is_json_object(parsed: Column) -> Column:
    """True when the text that :func:`object_fields` parsed is one JSON object. Never null."""
    ends = F.try_element_at(parsed, F.lit(2))[END] == F.lit(END_VALUE)
    is_object = F.try_element_at(parsed, F.lit(1)).isNotNull()
    return F.coalesce((F.size(parsed) == 2) & ends & is_object, F.lit(False))


def field_text(parsed: Column, field: str) -> Column:
    """A parsed field as text; null if absent, JSON null or not in one object."""
    return F.when(is_json_object(parsed), F.try_element_at(parsed, F.lit(1))[field])


def json_field_text(raw: Column | str, field: str) -> Column:
    """One field of a JSON object as text, null if absent, JSON null or not an object."""
    return field_text(object_fields(raw, [field]), field)


def is_scalar_field(raw: Column | str, field: str, text: Column) -> Column:
    """Whether the field with this ``text`` is a number or a string in ``raw``, and no list, object or truth value.

    Few texts look like one of those, and only they are parsed again to see
    whether they were quoted.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_as_col(raw)), f"$.{field}", "variant"))
    return F.when(text.rlike(r"\A(?:[\[{]|true\z|false\z)"), F.coalesce(kind == "STRING", F.lit(False))).otherwise(True)


def _quoted(text: Column) -> Column:
    """A text as a JSON string."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def object_without_keys(raw: Column | str, drop: Iterable[str]) -> Column:
    """Re-serialise a JSON object without the ``drop`` keys.

    Every other key keeps its value, nested objects and number types
    included; of a repeated key only the last value is kept. An object left
    without keys gives ``{}``. Null when ``raw`` is not an object.
    """
    drop = list(drop)
    raw = _as_col(raw)
    obj = F.from_json(raw, "map<string,variant>", JSON_OPTIONS)

    def last_kept(entries: Column) -> Column:
        def keep(entry: Column, i: Column) -> Column:
            later = F.slice(entries, i + 2, F.size(entries) + 1)
            repeated = F.exists(later, lambda other: other["key"] == entry["key"])
            return ~repeated & ~entry["key"].isin(*drop)
        return F.filter(entries, keep)

    def without_drop(o: Column) -> Column:
        # Repeated keys are rare: only then pay for the pairwise last-value scan.
        unique = F.size(F.array_distinct(F.map_keys(o))) == F.size(o)
        return (F.when(unique, F.to_json(F.map_filter(o, lambda k, v: ~k.isin(*drop))))
                .otherwise(F.to_json(F.map_from_entries(last_kept(F.map_entries(o))))))

    # Variants round integers beyond 38 digits, so objects with such numbers keep them as text.
    as_text = F.from_json(raw, "map<string,string>", JSON_OPTIONS)
    fields = F.zip_with(last_kept(F.map_entries(obj)), last_kept(F.map_entries(as_text)), lambda v, t: F.concat(
        _quoted(v["key"]), F.lit(":"), F.when(F.schema_of_variant(v["value"]) == "STRING", _quoted(t["value"]))
        .otherwise(F.coalesce(t["value"], F.lit("null")))))
    # A list of one object, so that the object is parsed once for all that is done with it.
    return (F.when(raw.rlike("[0-9]{38}"), F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}")))
            .otherwise(F.transform(F.array(obj), without_drop)[0]))
