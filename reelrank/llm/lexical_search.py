"""Ranked lexical search for a set of query items over all documents.

Scores are those of BM25 in integers, with saturation 1 and length weight 0.75.
For a block of items a document counts only through its bag: how often it holds
each term of the block's vocabulary, and its length factor ``m``.  Documents with
equal bags form a class.  Each class is scored once against all items of the
block, and the members of the best classes are put out in order of their ids.

Items are taken in blocks whose number and vocabulary are bounded, so what goes
to the tasks has a fixed size however many items there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.terms import terms
from reelrank.operators.numbering import top_n_within
from reelrank.plans.workspace import materialize

BLOCK_ITEMS = 1_000
BLOCK_TERMS = 20_000
SCORED_CELLS = 4_000_000  # classes times terms or items that a task holds as numbers at a time
EXACT = 2**53  # doubles add up whole numbers exactly below this


def search_items(items: DataFrame, docs: DataFrame, top: int = 10, item_col: str = "item_id", item_text_col: str = "text",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(item id, rank, id, score)``: the ``top`` highest-scoring documents of each item, with a score above 0.

    Equal scores rank by ascending id, rows without an id last.  Every row of either
    table counts by itself, also where ids repeat: an item id given twice gets two
    lists.  Null texts have no terms; an item without terms, or whose terms no
    document holds, has no rows.
    """
    spark = docs.sparkSession
    kinds = [items.schema[item_col].dataType, docs.schema[id_col].dataType]
    found = [_search_block(block, docs, top, kinds, id_col, text_col) for block in _blocks(items.select(item_col, item_text_col))]
    empty = T.StructType([T.StructField("item", kinds[0]), T.StructField("rank", T.IntegerType()),
                          T.StructField("id", kinds[1]), T.StructField("score", T.LongType())])
    result = reduce(DataFrame.union, found) if found else spark.createDataFrame([], empty)
    return result.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Items with their term counts, streamed to the driver in blocks of bounded size."""
    block: list[tuple[object, Counter]] = []
    vocabulary: set[bytes] = set()
    for item, text in items.toLocalIterator():
        counts = Counter(terms(text or ""))
        if block and (len(block) == BLOCK_ITEMS or len(vocabulary | counts.keys()) > BLOCK_TERMS):
            yield block
            block, vocabulary = [], set()
        if counts:
            block.append((item, counts))
            vocabulary |= counts.keys()
    if block:
        yield block


def _bags(docs: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n`` terms in all, and the distinct ``terms`` of the vocabulary with their counts ``tf``."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, often = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                bag = sorted((places[t], n) for t, n in Counter(found).items() if t in places)
                sizes.append(len(found))
                held.append([t for t, _ in bag])
                often.append([n for _, n in bag])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                                              pa.array(often, pa.list_(pa.int64()))], names=["id", "n", "terms", "tf"])

    return rows.mapInArrow(count, f"id {rows.schema[0].dataType.simpleString()}, n long, terms array<int>, tf array<long>")


def _search_block(block: list[tuple[object, Counter]], docs: DataFrame, top: int, kinds: list[T.DataType], id_col: str, text_col: str) -> DataFrame:
    vocabulary = sorted(set().union(*(counts for _, counts in block)))
    places = {term: i for i, term in enumerate(vocabulary)}
    bags = materialize(_bags(docs, places, id_col, text_col), "bags")
    number, length = bags.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {r.term: r["count"] for r in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = [math.floor(1000 * math.log((2 * number + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]

    # A class is named by a hash; the bag itself beside it keeps apart what the hash doesn't.
    m = F.expr(f"25 + (75 * n * {number}L) div {max(length, 1)}L").alias("m")
    held = bags.where(F.size("terms") > 0).select("id", m, "terms", "tf").withColumn("hash", F.xxhash64("m", "terms", "tf"))
    key = ["hash", "m", "terms", "tf"]
    members = top_n_within(held, key, [F.col("id").asc_nulls_last()], top, "place")
    classes = members.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("place", "id"))).alias("members"))

    best = classes.select("m", "terms", "tf", F.col("members.id").alias("members")).mapInArrow(
        _scorer(block, places, weights, top), f"item int, score long, members array<{kinds[1].simpleString()}>")
    # No document of a class can be among the first unless the class is, by its score and first member.
    first = top_n_within(best, "item", [F.col("score").desc(), F.get("members", F.lit(0)).asc_nulls_last()], top, "class_rank")
    ranked = top_n_within(first.select("item", "score", F.explode("members").alias("id")), "item",
                          [F.col("score").desc(), F.col("id").asc_nulls_last()], top)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                              T.StructType([T.StructField("item", T.IntegerType()), T.StructField("name", kinds[0])]))
    return ranked.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "rank", "id", "score")


def _scorer(block: list[tuple[object, Counter]], places: dict[bytes, int], weights: list[int], top: int):
    """Function that scores classes against all items of a block and keeps each item's best ones."""
    size, most = len(places), max(sum(counts.values()) for _, counts in block)
    # Whole numbers in doubles are exact and multiply fast; a huge item needs integers.
    kind = np.float64 if most * max(weights, default=0) * 1_000_000 < EXACT else np.int64
    term, item, worth = zip(*((places[t], i, n * weights[places[t]]) for i, (_, counts) in enumerate(block) for t, n in counts.items()))
    term, item, worth = np.array(term), np.array(item), np.array(worth, kind)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((size, len(block)), kind)
        table[term, item] = worth
        step = max(SCORED_CELLS // max(size, len(block)), 1)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                part = whole.slice(at, step)
                held, tf, m = part.column("terms"), part.column("tf"), part.column("m").to_numpy()
                rows = np.repeat(np.arange(part.num_rows), np.diff(held.offsets.to_numpy()))
                tf = tf.flatten().to_numpy()
                gains = np.zeros((part.num_rows, size), kind)
                gains[rows, held.flatten().to_numpy()] = (1_000_000_000 * tf) // (1000 * tf + 8 * m[rows])
                yield from _best(part.column("members"), (gains @ table).astype(np.int64), top)

    return score


def _best(members: pa.ListArray, scores: np.ndarray, top: int) -> Iterator[pa.RecordBatch]:
    """Each item's ``top`` classes with a score above 0; of equal ones, those with the smallest first member."""
    by_id = pc.sort_indices(pc.list_element(members, 0)).to_numpy()
    order = by_id[np.argsort(-scores[by_id], axis=0, kind="stable")[:top]]
    rank, item = np.nonzero(np.take_along_axis(scores, order, axis=0) > 0)
    row = order[rank, item]
    yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(scores[row, item]), members.take(pa.array(row))],
                                     names=["item", "score", "members"])
