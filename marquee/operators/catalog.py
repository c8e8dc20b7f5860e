"""Catalog text parsing: records, typed movie rows, rejects and the current catalog.

A catalog file is text whose records are separated by a blank line: an
``ITEM <id>`` line, then ``Key=Value`` lines.  Files arrive as one row per line
(file_name, file_time, line_no, line).  A file's text is its lines joined by
``\\n``; records are the pieces between occurrences of ``\\n\\n``, so the rules
below decide, line by line, which blank lines are separators:

* In a run of blank lines the ``\\n`` characters are consecutive, and the text
  splits on them in pairs from the left.  After a non-blank line, the 1st,
  3rd, 5th... blank line of the run is a separator; when the file itself
  starts with blank lines, the 2nd, 4th... are.  A blank last line has no
  ``\\n`` after it and never separates.
* A blank line that is not a separator belongs to the next record, which then
  starts with an empty first line (such records have no id and are dropped).
* An empty piece at the very end of a file is no record.

The line-level work is an ordered scan per file, split into blocks of line
numbers, so one huge file does not land in one task; the per-record work is a
grouped aggregation of a handful of lines per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordered import position

LINE_BLOCK = 100_000

ITEM_ID = r"ITEM (\d+)"
PRICE = r"\$(\d+\.\d+)"
TITLE_KEY = "Title="
PRICE_KEY = "ListPrice="
INT_MAX = 2147483647


def _block(line_no: Column, block: int) -> Column:
    return F.floor((line_no - 1) / block)


def _separates(last_content: Column) -> Column:
    """Whether a blank line is a 1st, 3rd... of its run, or a 2nd, 4th... where no content came before it."""
    return (F.col("line_no") - F.coalesce(last_content + 1, F.lit(0))) % 2 == 0


def _block_starts(lines: DataFrame) -> DataFrame:
    """What each block of lines needs to know of its file: one row per file and block.

    ``content_before`` and ``separator_before`` are the last non-blank line
    and the last separator ahead of the block.  Which blank lines separate at
    the begin of a block depends on the blocks before it, so a block reports
    the last even and the last odd one, and its predecessors decide.
    """
    blank, no = F.col("content").isNull(), F.col("line_no")
    known, open_run = F.col("last_content").isNotNull(), F.col("last_content").isNull()
    blocks = lines.groupBy("file_name", "block").agg(
        F.max("content").alias("content"), F.max("line_no").alias("end"),
        F.max(F.when(blank & known & _separates(F.col("last_content")), no)).alias("separator"),
        F.max(F.when(open_run & (no % 2 == 0), no)).alias("even"), F.max(F.when(open_run & (no % 2 == 1), no)).alias("odd"))
    file = Window.partitionBy("file_name")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({"content_before": F.max("content").over(earlier), "last_line": F.max("end").over(file)})
    at_begin = F.when(F.coalesce(F.col("content_before") + 1, F.lit(0)) % 2 == 0, F.col("even")).otherwise(F.col("odd"))
    return (blocks.withColumn("separator", F.coalesce("separator", at_begin))
            .select("file_name", "block", "content_before", "last_line", F.max("separator").over(earlier).alias("separator_before")))


def split_records(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Assign every line to its record.

    Returns the non-separator lines with ``record_start`` (the line number
    where the record begins) and ``last_line`` (the file's last line number),
    keeping file_name, file_time, line_no and line.  The last non-blank line
    before a blank line fixes the blank line's place in its run, hence whether
    it separates; a record starts just after the last separator before it.
    Both are looked up within a block of lines, and ``_block_starts`` brings
    what lies ahead of the block, so the lines are read twice in all.
    """
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    d = (lines.select("file_name", "file_time", "line_no", "line", _block(F.col("line_no"), block).alias("block"),
                      F.when(F.col("line") != "", F.col("line_no")).alias("content"))
         .withColumn("last_content", F.max("content").over(in_block)))
    d = d.join(_block_starts(d), ["file_name", "block"])
    separates = (F.col("content").isNull() & (F.col("line_no") < F.col("last_line"))
                 & _separates(F.coalesce("last_content", "content_before")))
    d = d.withColumn("separator", F.when(separates, F.col("line_no")))
    last_separator = F.coalesce(F.max("separator").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), "separator_before")
    return (d.withColumn("record_start", F.coalesce(last_separator + 1, F.lit(1))).where(F.col("separator").isNull())
            .select("file_name", "file_time", "line_no", "line", "record_start", "last_line"))


def assemble_records(record_lines: DataFrame) -> DataFrame:
    """One row per record: first line, Title and ListPrice text, with the empty
    final piece of a file removed.

    Each value is the first matching line's text after its key, taken with
    ``min_by`` over the line number, so a record is never collected whole.
    """
    line, no = F.col("line"), F.col("line_no")
    title_no = F.when(line.startswith(TITLE_KEY), no)
    price_no = F.when(line.startswith(PRICE_KEY), no)
    recs = record_lines.groupBy("file_name", "record_start").agg(
        F.first("file_time").alias("file_time"),
        F.first("last_line").alias("last_line"),
        F.min_by(line, no).alias("first_line"),
        F.min_by(F.substring(line, len(TITLE_KEY) + 1, INT_MAX), title_no).alias("title_text"),
        F.min_by(F.substring(line, len(PRICE_KEY) + 1, INT_MAX), price_no).alias("price_text"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    empty_final = ((F.col("n_lines") == 1) & (F.col("first_line") == "")
                   & (F.col("record_start") == F.col("last_line")))
    return recs.where(~empty_final)


def _nullify_empty(c: Column) -> Column:
    return F.when(c != "", c)


def typed_records(records: DataFrame) -> DataFrame:
    """Add movie_id, Title and parsed_price to assembled records.

    movie_id: digits of the first ``ITEM `` followed by digits on the first
    line, as INT (null if none or too large).  parsed_price: the first
    ``$digits.digits`` after ``ListPrice=``, as FLOAT.
    """
    movie_id = _nullify_empty(F.regexp_extract("first_line", ITEM_ID, 1)).try_cast("int")
    price = _nullify_empty(F.regexp_extract("price_text", PRICE, 1)).try_cast("float")
    return records.withColumns({"movie_id": movie_id, "Title": F.col("title_text"),
                                "parsed_price": price})


def parse_catalog_lines(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Typed rows of every record, kept or not, with file and position columns."""
    return typed_records(assemble_records(split_records(lines, block)))


def complete(parsed: DataFrame) -> DataFrame:
    """Records with an id, a Title and a price (an empty Title counts)."""
    return parsed.where(F.col("movie_id").isNotNull() & F.col("Title").isNotNull()
                        & F.col("parsed_price").isNotNull())


def staged_catalog(lines: DataFrame, with_file: bool = False) -> DataFrame:
    """Parsed movie rows of every file: movie_id, Title, parsed_price; repeats kept."""
    rows = complete(parse_catalog_lines(lines))
    cols = ["movie_id", "Title", "parsed_price"]
    return rows.select("file_name", *cols) if with_file else rows.select(*cols)


def catalog_rejects(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Records parsing drops, numbered within their file, with the first missing field."""
    parsed = parse_catalog_lines(lines, block)
    numbered = position(parsed, ["file_name"], ["record_start"],
                        _block(F.col("record_start"), block), "record_no")
    reason = (F.when(F.col("movie_id").isNull(), "no_id")
              .when(F.col("Title").isNull(), "no_title")
              .when(F.col("price_text").isNull(), "no_price")
              .when(F.col("parsed_price").isNull(), "bad_price"))
    return (numbered.select("file_name", "record_no", "first_line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_catalog(lines: DataFrame) -> DataFrame:
    """One current row per movie: its first record in the latest file listing it.

    Latest is the greatest file_time, then file_name.  ``max_by`` over a
    struct aggregates map-side, so a movie present in every file stays cheap.
    """
    rows = complete(parse_catalog_lines(lines))
    pick = F.max_by(F.struct("Title", "parsed_price", "file_name"),
                    F.struct("file_time", "file_name", (-F.col("record_start")).alias("r")))
    return (rows.groupBy("movie_id").agg(pick.alias("_p"))
            .select("movie_id", F.col("_p.Title").alias("title"),
                    F.col("_p.parsed_price").alias("parsed_price"),
                    F.col("_p.file_name").alias("file_name")))


def list_item_ids(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Second whitespace token of every line that starts with ``ITEM``; no checks, repeats kept.

    ``keep`` names line columns to carry along (such as ``line_id``).
    """
    keep = keep or []
    ws = "[ \\t\\r]+"
    trimmed = F.regexp_replace(F.col("line"), "^[ \\t\\r]+|[ \\t\\r]+$", "")
    tokens = F.split(trimmed, ws)
    return (lines.where(F.col("line").startswith("ITEM"))
            .select(*keep, tokens.alias("_t"))
            .where(F.size("_t") >= 2)
            .select(*keep, F.col("_t")[1].alias("item_id")))


def catalog_events(staged: DataFrame, publish_time: Column, keep: tuple = ()) -> DataFrame:
    """Catalog event rows for staged movie rows, published at ``publish_time``.

    A field missing from the input is filled with its type's empty value;
    a null that is present stays null.  ``keep`` names input columns to carry
    in front of the event columns.
    """
    cols = set(staged.columns)
    movie_id = F.col("movie_id") if "movie_id" in cols else F.lit(0)
    title = F.col("Title") if "Title" in cols else F.lit("")
    price = F.col("parsed_price") if "parsed_price" in cols else F.lit(0.0)
    return staged.select(
        *keep,
        F.lit("movies_catalog_enriched").alias("event_name"),
        movie_id.cast("int").alias("movie_id"),
        title.cast("string").alias("title"),
        price.cast("float").alias("parsed_price"),
        F.date_format(publish_time, "yyyy-MM-dd HH:mm:ss").alias("event_time"),
    )


def parse_record_text(records: DataFrame, text: str = "value") -> DataFrame:
    """Typed fields of catalog records given as text (one row per record).

    This is the form a text read with ``lineSep="\\n\\n"`` yields: each
    record's lines are split on ``\\n`` and the same field rules apply as for
    records assembled from line rows.
    """
    lines = F.split(F.col(text), "\n")
    title_line = F.get(F.filter(lines, lambda l: l.startswith(TITLE_KEY)), 0)
    price_line = F.get(F.filter(lines, lambda l: l.startswith(PRICE_KEY)), 0)
    assembled = records.withColumns({
        "first_line": F.get(lines, 0),
        "title_text": F.substring(title_line, len(TITLE_KEY) + 1, INT_MAX),
        "price_text": F.substring(price_line, len(PRICE_KEY) + 1, INT_MAX),
    })
    return typed_records(assembled)


def delivered_prices(lines: DataFrame) -> DataFrame:
    """A movie's price in each file that lists it, that of its first record there."""
    return (complete(parse_catalog_lines(lines)).groupBy("movie_id", "file_name")
            .agg(F.first("file_time").alias("file_time"), F.min_by("parsed_price", "record_start").alias("parsed_price")))


def price_changes(lines: DataFrame) -> DataFrame:
    """Deliveries that change a movie's list price, with the price it had before.

    A movie's price in a delivery is that of its first record in the file.
    Per movie there is one row per delivery listing it, so ordering a movie's
    deliveries touches at most as many rows as there are files, however often
    the movie is repeated inside them.
    """
    per_file = delivered_prices(lines)
    w = Window.partitionBy("movie_id").orderBy("file_time", "file_name")
    with_prev = per_file.withColumn("previous_price", F.lag("parsed_price").over(w))
    return (with_prev.where(F.col("previous_price").isNotNull()
                            & (F.col("previous_price") != F.col("parsed_price")))
            .select("movie_id", "file_name", "file_time", "previous_price", "parsed_price",
                    (F.col("parsed_price").cast("double") - F.col("previous_price").cast("double"))
                    .alias("change")))
