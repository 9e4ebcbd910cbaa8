"""Typed fields from JSON text of varying shape (Spark VARIANT based).

Documents carry no mapping: a field may be a number in one body and text in another.  Bodies are
parsed once with ``try_parse_json``; each field is then coerced to the declared type by looking at
the JSON type it actually has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_object(body) -> Column:
    """VARIANT of ``body`` when it is one JSON object, else NULL.

    The parser ignores what follows the first value, so the body must also be valid inside an array
    and inside an object: text after it, or a second object, breaks one of the two.
    """
    body = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(body)
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull())
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & alone, v)


def _at(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_at(v, name))


def present(v: Column, name: str) -> Column:
    """Whether the object has the key (a JSON null counts as present)."""
    return F.coalesce(_at(v, name).isNotNull(), F.lit(False))


def json_string(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(_type(v, name) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def json_int(v: Column, name: str) -> Column:
    """An int from a JSON integer or a string of ASCII digits; NULL otherwise or out of range."""
    t = _type(v, name)
    s = F.variant_get(v, f"$.{name}", "string")
    return (F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, f"$.{name}", "int"))
             .when((t == "STRING") & s.rlike("^[0-9]+\\z"), s.try_cast("int")))


def json_double(v: Column, name: str) -> Column:
    """A double from a JSON number or a decimal numeric string (``12``, ``-3.5``)."""
    t = _type(v, name)
    s = F.variant_get(v, f"$.{name}", "string")
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    return (F.when(numeric, F.try_variant_get(v, f"$.{name}", "double"))
             .when((t == "STRING") & s.rlike("^-?[0-9]+(\\.[0-9]+)?\\z"), s.try_cast("double")))
