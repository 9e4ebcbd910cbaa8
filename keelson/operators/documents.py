"""Document indexes built from write feeds: parsing, replay, upserts, patches and deletes.

A write feed has one row per request: ``doc_id, seq`` (write order), ``op`` (``index`` replaces
the whole document, ``update`` sets only the fields present in its body, ``delete`` removes the
document) and a JSON ``body``.  Replaying a feed is one aggregation per document: every field takes
its value from the latest write that set it, which Spark computes with partial ``max_by``
aggregates, so a document written millions of times never meets in one task whole and no join is
needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.json import json_double, json_int, json_string, parse_object, present
from keelson.operators.ranking import running_last, with_next

# Document fields and their coercion: JSON strings, an int and a double.
PERSON_FIELDS = {"name": "string", "age": "int", "phone": "string", "price": "double", "product_from": "string"}
DOC_COLUMNS = ["doc_id", *PERSON_FIELDS, "last_seq"]

_COERCE = {"string": json_string, "int": json_int, "double": json_double}


def parse_documents(writes: DataFrame, fields: dict[str, str] = PERSON_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per write: ``doc_id, seq, op, valid``, the coerced fields (NULL unless valid), a
    ``has_<field>`` flag per field and the columns to ``keep``.  Deletes need no body and are valid."""
    v = parse_object("body")
    staged = writes.select("doc_id", "seq", "op", *keep, v.alias("_v"))
    is_delete = F.col("op") == "delete"
    valid = is_delete | F.col("_v").isNotNull()
    cols = [F.col("doc_id"), F.col("seq"), F.col("op"), valid.alias("valid")]
    for name, typ in fields.items():
        cols.append(F.when(~is_delete, _COERCE[typ](F.col("_v"), name)).alias(name))
    for name in fields:
        cols.append(F.when(~is_delete, present(F.col("_v"), name)).otherwise(F.lit(False)).alias(f"has_{name}"))
    return staged.select(*cols, *keep)


def _replay(parsed: DataFrame, fields: Sequence[str], exists: Column, use_updates: bool) -> DataFrame:
    valid_index = (F.col("op") == "index") & F.col("valid")
    valid_update = (F.col("op") == "update") & F.col("valid")
    aggs = [exists.alias("_exists")]
    setters = valid_index
    if use_updates:
        setters = valid_index | valid_update
    for f in fields:
        sets_f = valid_index | (valid_update & F.col(f"has_{f}")) if use_updates else valid_index
        aggs.append(F.max_by(F.col(f), F.when(sets_f, F.col("seq"))).alias(f))
    aggs.append(F.max(F.when(setters, F.col("seq"))).alias("last_seq"))
    return (parsed.groupBy("doc_id").agg(*aggs)
                  .filter(F.col("_exists")).select("doc_id", *fields, "last_seq"))


def apply_writes(parsed: DataFrame, fields: Sequence[str] = tuple(PERSON_FIELDS)) -> DataFrame:
    """Current documents after replaying index, update and delete writes in ``seq`` order.

    A document exists when its latest index-or-delete write is a valid index; updates before it
    are overwritten by it and updates after it apply field by field.  Invalid bodies are skipped.
    """
    resets = ((F.col("op") == "index") & F.col("valid")) | (F.col("op") == "delete")
    exists = F.coalesce(F.max_by(F.col("op") == "index", F.when(resets, F.col("seq"))), F.lit(False))
    return _replay(parsed, fields, exists, use_updates=True)


def document_history(parsed: DataFrame, fields: Sequence[str] = tuple(PERSON_FIELDS)) -> DataFrame:
    """Every state of every document: ``doc_id, from_seq, to_seq, written_at`` and its fields.

    ``parsed`` comes from :func:`parse_documents` with ``written_at`` kept.  A state holds from the index or update that made it
    up to the document's next write that takes effect (NULL: it still holds).  Updates and deletes of a document that
    does not exist then, and writes with invalid bodies, have no effect.
    """
    writes = parsed.filter("valid")
    index, update = F.col("op") == "index", F.col("op") == "update"
    # An update changes nothing about existence, so the value so far is also the one before it.
    known = {"_lives": F.when(~update, index)}
    known |= {f"_now_{f}": F.when(index | (update & F.col(f"has_{f}")), F.struct(F.col(f).alias("v"))) for f in fields}
    states = running_last(writes, known, ["seq"], ["doc_id"])
    # A delete counts when it ends a state; a second one in a row follows no state and is harmless.
    effective = states.filter(F.col("_lives") | (F.col("op") == "delete"))
    return (with_next(effective, ["seq"], ["seq"], ["doc_id"]).filter(F.col("op") != "delete")
            .select("doc_id", F.col("seq").alias("from_seq"), F.col("next.seq").alias("to_seq"), "written_at",
                    *[F.col(f"_now_{f}.v").alias(f) for f in fields]))


def upsert_documents(parsed: DataFrame, fields: Sequence[str] = tuple(PERSON_FIELDS)) -> DataFrame:
    """Whole-document writes by id: the valid index write with the greatest ``seq`` wins."""
    idx = parsed.filter((F.col("op") == "index") & F.col("valid"))
    return _replay(idx, fields, F.lit(True), use_updates=False)


def patch_documents(parsed: DataFrame, fields: Sequence[str] = tuple(PERSON_FIELDS)) -> DataFrame:
    """Latest valid index write as the base, then later valid updates field by field; updates of
    ids without a base are ignored and deletes are not applied."""
    has_base = F.max((F.col("op") == "index") & F.col("valid"))
    return _replay(parsed.filter(F.col("op") != "delete"), fields, has_base, use_updates=True)


def delete_documents(parsed: DataFrame, fields: Sequence[str] = tuple(PERSON_FIELDS)) -> DataFrame:
    """Latest valid index write per id, removed when a delete of that id comes after it."""
    base = ((F.col("op") == "index") & F.col("valid")) | (F.col("op") == "delete")
    exists = F.coalesce(F.max_by(F.col("op") == "index", F.when(base, F.col("seq"))), F.lit(False))
    return _replay(parsed.filter(F.col("op") != "update"), fields, exists, use_updates=False)


def delete_by_key(docs: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Remove the rows whose key is in ``keys``."""
    return docs.join(keys.select(key).distinct(), key, "left_anti")


def delete_where(docs: DataFrame, predicate: Column) -> DataFrame:
    """Remove documents matching ``predicate``; a NULL (missing field) never matches."""
    return docs.filter(~F.coalesce(predicate, F.lit(False)))


def documents_to_json(docs: DataFrame, id_col: str = "doc_id", fields=tuple(PERSON_FIELDS)) -> DataFrame:
    """Typed documents back to ``id, body`` JSON text (NULL fields are left out of the object)."""
    return docs.select(id_col, F.to_json(F.struct(*fields)).alias("body"))
