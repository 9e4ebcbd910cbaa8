"""Order-sensitive document fingerprints (Order MinHash).

A text is seen as its runs of ``k`` words, numbered where a run occurs again, so that repetitions count.  The
runs with the smallest hashes are selected.  Neighbours among them are put in the order in which the text has
them and hashed as a pair.  Two texts share a pair only if both have both runs, in the same order, so the
share of common pairs falls with every insertion, deletion or move, as the edit distance grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.texts import let, word_runs, words
from keelson.operators.ranking import ordinal


PLACE_BITS = 24


def order_marks(text: Column, k: int = 2, minima: int = 64) -> Column:
    """The hashed pairs of a text: at most ``minima`` 32-bit numbers, none for a text without words.

    ``k`` is a power of two.  A selected run is one number: 40 bits of hash and 24 bits of place, so that
    sorting plain numbers sorts by hash and place.  Places from 2**24 on count as that one.
    """
    def run(h: Column, i: Column) -> Column:
        place = F.least(i, F.lit((1 << PLACE_BITS) - 1)).cast("long")
        return F.shiftleft(F.shiftright(h, PLACE_BITS), PLACE_BITS).bitwiseOR(place)

    def hash_of(v: Column) -> Column:
        return F.shiftright(v, PLACE_BITS)

    def place_of(v: Column) -> Column:
        return v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))

    def is_first(x: Column, v: Column, j: Column) -> Column:
        return F.coalesce(hash_of(F.get(x, j - 1)) != hash_of(v), F.lit(True))

    def numbered(again: Column) -> Column:
        """Second and later occurrences, in order, hashed anew with their number."""
        starts = F.filter(F.sequence(F.lit(0), F.size(again) - 1), lambda j: is_first(again, F.get(again, j), j))
        numbers = let(starts, lambda s: F.flatten(F.transform(s, lambda at, t: F.sequence(
            F.lit(1), F.coalesce(F.get(s, t + 1), F.size(again)) - at))))
        return let(numbers, lambda n: F.transform(again, lambda v, j: run(F.xxhash64(hash_of(v), F.get(n, j)), place_of(v))))

    def smallest(x: Column) -> Column:
        def merged(again: Column) -> Column:
            # Enough of the start to hold the smallest first occurrences.
            start = F.slice(x, 1, F.size(again) + minima + 1)
            firsts = F.filter(start, lambda v, j: is_first(x, v, j))
            return F.when(F.size(again) == 0, firsts).otherwise(F.sort_array(F.concat(firsts, numbered(again))))

        return F.slice(let(F.filter(x, lambda v, j: ~is_first(x, v, j)), merged), 1, minima + 1)

    def pairs(low: Column) -> Column:
        def pair(a: Column, j: Column) -> Column:
            b = F.get(low, j + 1)
            return F.when(place_of(a) < place_of(b), F.hash(hash_of(a), hash_of(b))).otherwise(F.hash(hash_of(b), hash_of(a)))

        return F.when(F.size(low) == 1, F.transform(low, lambda a: F.hash(hash_of(a)))).otherwise(
            F.transform(F.slice(low, 1, F.greatest(F.size(low) - 1, F.lit(0))), pair))

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    # A text shorter than a run is taken word by word.
    runs = let(hashes, lambda x: F.when(F.size(x) >= k, word_runs(x, k)).otherwise(x))
    return let(let(F.sort_array(F.transform(runs, run)), smallest), pairs)


def as_text(marks: Column) -> Column:
    """A fingerprint as text, eight hexadecimal digits for each pair."""
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of pairs that two fingerprints have in common, from 0 to 1; two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    total = F.size(F.array_union(a, b))
    return F.when(total == 0, 1.0).otherwise(common / total)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 2,
                          minima: int = 64) -> DataFrame:
    """The id and ``fingerprint`` of every document, as text; see :func:`order_marks`.

    A null text counts as empty and has an empty fingerprint; equal texts have equal fingerprints.
    """
    return docs.select(id_col, as_text(order_marks(F.col(text_col), k, minima)).alias("fingerprint"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 2,
                       minima: int = 64) -> DataFrame:
    """Fingerprint every document and a heavily edited form of it, and compare.

    The edited text has its second half replaced by as much of the beginning of the next document, by
    descending id; after the last comes the first.  Returns the id, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited text and
    to the next document).

    Null text counts as empty.  Rows that share an id follow each other's successor; as a next document,
    the one with the smallest beginning stands for them.  A null id comes last.  An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    marked = rows.withColumn("marks", order_marks(F.col("text"), k, minima))
    halves = rows.groupBy("id").agg(F.max(F.floor(F.length("text") / 2)).cast("int").alias("half"))
    order = ordinal(halves, [F.desc_nulls_last("id")])
    n = order.count()
    before = order.select(F.col("id").alias("for_id"), F.col("half").alias("wanted"), (F.col("pos") % max(n, 1) + 1).alias("next"))
    wanted = order.join(before, order["pos"] == before["next"]).select(F.col("id").alias("of_id"), "for_id", "wanted")
    # Only as much of a document travels to its predecessor as that needs.
    heads = (marked.join(wanted, marked["id"].eqNullSafe(wanted["of_id"]))
             .select("for_id", F.struct(F.expr("substring(text, 1, wanted)").alias("text"), "marks").alias("next"))
             .groupBy("for_id").agg(F.min("next").alias("next")))
    both = marked.join(heads, marked["id"].eqNullSafe(heads["for_id"]))
    edited = F.expr("concat(left(text, length(text) - cast(floor(length(text) / 2) as int)),"
                    " left(next.text, cast(floor(length(text) / 2) as int)))")
    both = both.select("id", F.length("text").cast("long").alias("n_chars"), "marks", F.col("next.marks").alias("next_marks"),
                       edited.alias("edited"))
    both = both.withColumns({"edited_sha256": F.sha2("edited", 256), "edited_marks": order_marks(F.col("edited"), k, minima)})
    return both.select(F.col("id").alias(id_col), "n_chars", "edited_sha256", as_text(F.col("marks")).alias("fingerprint"),
                       as_text(F.col("edited_marks")).alias("edited_fingerprint"),
                       likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                       likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
