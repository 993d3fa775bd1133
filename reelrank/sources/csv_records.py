"""Film records of delivered CSV files whose quoted fields may span lines.

Whether a line starts inside a quoted field depends on all lines before it.
Each line is therefore reduced to what it does to that state: open or closed
quote after it, for either state before it.  Such effects can be chained in any
grouping.  So a file is cut into blocks of lines, each task chains the lines of
its blocks for both states, and only one row per block is chained over the whole
file.  Lines of one record are then joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelrank.functions.csv_fields import csv_fields, strip_line_end, trim_blanks
from reelrank.plans.workspace import materialize

# Fields up to the last one, which opens a quote and doesn't close it.  Text after a closing quote belongs to its field.
_LEFT_OPEN = '\\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?:[^,"][^,]*+)?+),)*+"(?:[^"]++|"")*+\\z'
_DIGITS = "\\A[0-9]+\\z"


BLOCK_LINES = 100_000


def _left_open(text: Column) -> Column:
    return text.rlike(_LEFT_OPEN).cast("int")


def _swaps(window: WindowSpec) -> Column:
    """How many rows so far swap the state: open before, closed after, and the reverse.  Others set or keep it."""
    return F.sum(F.when((F.col("from_closed") == 1) & (F.col("from_open") == 0), 1).otherwise(0)).over(window)


def _with_set_at(effects: DataFrame, window: WindowSpec) -> DataFrame:
    """Adds the state that a row sets plus the swaps up to it, so that adding later totals leaves only later swaps; null if it sets none."""
    return effects.withColumn("set_at", F.when(F.col("from_closed") == F.col("from_open"), F.col("from_closed") + _swaps(window)))


def _open_after(start: int, window: WindowSpec) -> Column:
    """Whether a quote is open after a row, if the state before the window is ``start``."""
    return (F.coalesce(F.last("set_at", ignorenulls=True).over(window), F.lit(start)) + _swaps(window)) % 2


def _lines_with_record(lines: DataFrame) -> DataFrame:
    """``file_name, first_line, line_no, text, open_after`` of every data line that belongs to a record."""
    text = F.col("text")
    data = lines.where(F.col("line_no") != 1).select("file_name", "line_no", strip_line_end("line").alias("text"))
    effects = (data.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES)).withColumn("from_closed", _left_open(text))
               .withColumn("from_open", _left_open(F.concat(F.lit('"'), text))))
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    chained = _with_set_at(effects, in_block).select(
        "file_name", "block", "line_no", "text", _open_after(0, in_block).alias("if_closed"), _open_after(1, in_block).alias("if_open"))
    chained = materialize(chained, "quote-states")

    # From here to the join: one row per block.
    in_file = Window.partitionBy("file_name").orderBy("block")
    blocks = chained.groupBy("file_name", "block").agg(F.max_by(F.struct("if_closed", "if_open"), "line_no").alias("end"))
    blocks = _with_set_at(blocks.select("file_name", "block", F.col("end.if_closed").alias("from_closed"), F.col("end.if_open").alias("from_open")), in_file)
    ends = blocks.select("file_name", "block", _open_after(0, in_file).alias("open_after"))
    before = ends.select("file_name", "block", F.coalesce(F.lag("open_after").over(in_file), F.lit(0)).alias("open_before"))

    states = chained.join(before, ["file_name", "block"]).withColumn("open_after", F.when(F.col("open_before") == 1, F.col("if_open")).otherwise(F.col("if_closed")))
    states = states.withColumn("starts", F.coalesce(F.lag("open_after").over(in_block), F.col("open_before")) == 0)
    start = F.when(F.col("starts"), F.col("line_no"))
    # A record that began in an earlier block began with that block's last start.
    last = states.groupBy("file_name", "block").agg(F.max(start).alias("last"))
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("file_name", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return (states.join(carried, ["file_name", "block"])
            .withColumn("first_line", F.coalesce(F.last(start, ignorenulls=True).over(in_block), F.col("carried")))
            .where(~(F.col("starts") & (text == ""))).select("file_name", "first_line", "line_no", "text", "open_after"))


def movie_file_records(lines: DataFrame) -> DataFrame:
    """Every record of movies CSV files: ``file_name, line_no, text, movie_id, title, genres, reason``.

    ``line_no`` is the record's first line.  Line 1 of a file is its header; every
    line loses one trailing carriage return; empty lines between records are
    skipped.  ``reason`` is null for a good record, else ``unclosed_quote`` (the
    rest of the file is one record, of which ``text`` holds the first line),
    ``field_count`` or ``bad_id``.
    """
    placed = _lines_with_record(lines)
    # One row per file.  Only the first line of an unclosed record is kept, however much follows.
    ends = placed.groupBy("file_name").agg(F.max_by(F.struct("first_line", "open_after"), "line_no").alias("end"))
    unclosed = ends.where("end.open_after = 1").select("file_name", F.col("end.first_line").alias("first_line"), F.lit(True).alias("unclosed"))
    whole = (placed.join(unclosed, ["file_name", "first_line"], "left").where("unclosed is null or line_no = first_line")
             .groupBy("file_name", "first_line")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts"), F.max("unclosed").alias("unclosed")))
    fields = whole.select("file_name", F.col("first_line").alias("line_no"), F.array_join("parts.text", "\n").alias("text"), "unclosed")
    fields = fields.withColumn("fields", csv_fields("text"))
    number = trim_blanks(F.get("fields", F.lit(0)))
    movie_id = F.when(number.rlike(_DIGITS), number.try_cast("long"))
    reason = (F.when(F.col("unclosed"), "unclosed_quote")
              .when(F.col("fields").isNull() | (F.size("fields") != 3), "field_count").when(movie_id.isNull(), "bad_id"))
    return fields.select("file_name", "line_no", "text", movie_id.alias("movie_id"), F.get("fields", F.lit(1)).alias("title"),
                         F.get("fields", F.lit(2)).alias("genres"), reason.alias("reason"))
