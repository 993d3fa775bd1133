"""Document fingerprints from closed syncmers.

A text is cut into units by what stands there alone: words up to 16 characters,
single characters of scripts without spaces, and longer runs in pieces that end
with a vowel, digit or mark.  Every run of four
units is a k-mer whose inner substrings are its three pairs of neighbouring
units.  A k-mer is chosen when the pair with the smallest hash lies at its
start or end (Edgar, 2021).  The choice looks at nothing outside the k-mer, so
an edit changes the chosen anchors around it only, and equal passages have
equal anchors wherever they stand.  A fingerprint is the short hashes of all of
a text's anchors in order of position, from which the overlap of two texts is
counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.numbering import number_rows

# Alphabets up to Malayalam and Sinhala; what comes later is mostly written without spaces.
_LETTER = r"[\x21-\u0DFF]"
_PIECE_END = r"[aeiouAEIOU0-9\p{Punct}]"
_IN_PIECE = r"[\x21-\u0DFF&&[^aeiouAEIOU0-9\p{Punct}]]"
UNIT = rf"{_LETTER}{{1,16}}+(?!{_LETTER})|{_IN_PIECE}*+{_PIECE_END}|{_IN_PIECE}++|[^\x20\x09-\x0D]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column) -> Column:
    """The chosen k-mers of a text as ``array<struct<hash, position>>``, position in units.

    A text with fewer than four units, or whose only k-mer isn't chosen, has one
    anchor for all of it; a null or empty text has none.
    """
    def choose(pairs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            last = F.get(pairs, i + 2)
            return F.when(last.isNotNull() & (F.least(first, last) <= F.get(pairs, i + 1)), F.struct(F.hash(first, last).alias("hash"), i.alias("position")))
        return F.filter(F.transform(pairs, anchor), lambda x: x.isNotNull())

    def of(units: Column) -> Column:
        hashes = F.transform(units, lambda u: F.xxhash64(u))
        pairs = _let(hashes, lambda h: F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - 1, F.lit(0))), F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b)))
        whole = F.array(F.struct(F.hash(units).alias("hash"), F.lit(0).alias("position")))
        chosen = _let(pairs, choose)
        return F.when(F.size(units) == 0, F.slice(whole, 1, 0)).otherwise(_let(chosen, lambda c: F.when(F.size(c) > 0, c).otherwise(whole)))

    return _let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), of)


def fingerprint(text: Column) -> Column:
    """The 32-bit hashes of all anchors of a text, in order of position."""
    return F.transform(anchors(text), lambda a: a["hash"])


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchors that two fingerprints have in common (0 to 1); 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    return _let(F.size(F.array_union(a, b)), lambda n: F.when(n == 0, F.lit(1.0)).otherwise(both / n))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited copy, whose last third starts like the next document.

    The next document is the one with the next smaller id; after the last comes
    the first.  The edited text drops its last ``floor(n_chars / 3)`` characters
    and takes as many (or all) from the start of the next document.  Returns the
    id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.

    A null text counts as empty.  Null ids come last.  Where an id repeats, each
    row is kept, and for its neighbour the smallest text start stands for the id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A key without nulls: both joins and the grouping between them then share one way of dealing out rows.
    key = F.concat(F.lit("id "), F.col("id").cast("string"))
    key = F.coalesce(key, F.lit("")).alias("key")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    ids = rows.groupBy("id").agg((F.max(F.char_length("text")) / 3).cast("long").alias("wanted"))
    order = number_rows(ids, [F.col("id").desc_nulls_last()], "place").select(key, "wanted", "place")
    total = order.count()
    # Each id with the id before it, which wants the start of its text.
    before = order.select(F.col("key").alias("for_key"), "wanted", (F.col("place") % max(total, 1) + 1).alias("place"))
    asked = before.join(order.select("key", "place"), "place").drop("place")
    # Both joins read the same columns, so the texts are shuffled once; the id is read back from the key.
    keyed = rows.select(key, "text")
    # Only the wanted start and the fingerprint travel to the neighbour, not the text.
    starts = (keyed.join(asked, "key")
              .select("for_key", F.substring("text", F.lit(1), F.col("wanted").cast("int")).alias("start"), fingerprint(F.col("text")).alias("next"))
              .groupBy(F.col("for_key").alias("key")).agg(F.min(F.struct("start", "next")).alias("n")))
    n, kept = F.char_length("text"), F.col("n_chars") - (F.col("n_chars") / 3).cast("long")
    third = (F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), kept.cast("int")), F.substring(F.col("n.start"), F.lit(1), third))
    both = (keyed.join(starts, "key").withColumn("n_chars", n.cast("long"))
            .select(F.expr("substring(key, 4)").try_cast(docs.schema[id_col].dataType).alias("id"), "n_chars", F.col("n.next").alias("next"), F.sha2(edited, 256).alias("edited_sha256"),
                    fingerprint(F.col("text")).alias("own"), fingerprint(edited).alias("edited")))
    return both.select(F.col("id").alias(id_col), "n_chars", "edited_sha256", F.array_join("own", " ").alias("fingerprint"),
                       F.array_join("edited", " ").alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
