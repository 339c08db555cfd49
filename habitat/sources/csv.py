"""Bulk CSV files read by their header, every field kept as text.

Casting happens later (see ``operators.ingest.csv_typed_read``) so that a
failed cast rejects only its line instead of failing or nulling the read.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One field with the comma before it: quoted text with doubled quotes, or plain text.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

LONGEST = 1_000  # lines that a record may fill in files with missing quotes
CHUNK = 100_000  # lines in which such records are looked for together


def _fields(record: Column) -> Column:
    """The fields of one CSV record as an array of text."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Records of headed CSV files: ``file_name``, ``line_no`` and ``columns`` as text.

    ``line_no`` is the record's position in its file, the header being 1.  Line
    breaks inside quotes belong to the field, quotes in a field are doubled and
    backslashes are plain text.  Empty fields, and columns that a file lacks,
    are null; blank lines are no records.

    Large files are read in blocks.  Whether a block starts inside quotes, and
    at which record, follows from the counts of quotes and lines before it.  The
    session needs a checkpoint folder: the records are stored once."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    upto = Window.partitionBy("file", "block").orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("quotes", quotes).withColumn("seen", F.sum("quotes").over(upto))
    # Records starting at each line, for a block that starts outside quotes and for one inside.
    open_before = (F.col("seen") - F.col("quotes")) % 2
    text = ~F.col("line").rlike(r"^\r?$")
    lines = lines.withColumns({
        "outside": F.sum(((open_before == 0) & text).cast("int")).over(upto),
        "inside": F.sum(((open_before == 1) & text).cast("int")).over(upto)})

    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("outside").alias("outside"), F.max("inside").alias("inside"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("opened", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    started = F.when(F.col("opened") == 0, F.col("outside")).otherwise(F.col("inside"))
    blocks = blocks.withColumn("started", started).select(
        "file", "block", "opened", F.coalesce(F.sum("started").over(earlier), F.lit(0)).alias("before"))

    here = F.when(F.col("opened") == 0, F.col("outside")).otherwise(F.col("inside"))
    blank = (open_before == F.col("opened")) & ~text
    numbered = lines.join(blocks, ["file", "block"]).where(~blank).select(
        "file", (F.col("before") + here).alias("line_no"), "block", "place", "line")
    records = numbered.groupBy("file", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", "line"))).alias("parts"))
    records = records.select("file", F.col("parts")[0]["block"].alias("block"), "line_no", _fields(
        F.regexp_replace(F.array_join("parts.line", "\n"), r"\r$", "")).alias("fields")).checkpoint()

    return _by_header(records, "block", columns)


def _by_header(records: DataFrame, part: str, columns: Sequence[str], *others: str) -> DataFrame:
    """``columns`` of all records but the headers, found by the names in their file's header.

    Every ``part`` of a file gets the header, so that one large file is joined in many tasks."""
    headers = records.where("line_no = 1").select("file", F.transform(
        "fields", lambda f: F.trim(F.replace(f, F.lit("\ufeff"), F.lit("")))).alias("header"))
    headers = records.select("file", part).distinct().join(headers, "file")
    found = records.where("line_no > 1").join(headers, ["file", part])
    # Spark gives paths as URLs; a plus sign in them is itself, not a space.
    file_name = F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B")))
    return found.select(
        file_name.alias("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        *[F.nullif(F.get("fields", (F.array_position("header", F.lit(c)) - 1).cast("int")), F.lit(""))
          .alias(c) for c in columns], *others)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files with their numbers from 1: (file, line_no, line)."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.count("*").alias("n")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("file", "block").orderBy("place"))
    return lines.withColumn("here", here).join(blocks, ["file", "block"]).select(
        "file", (F.col("before") + F.col("here")).alias("line_no"), "line")


def _records_from_lines(n_fields: int) -> Callable[[pa.Table], pa.Table]:
    """For a run of a file's lines: how many lines the sound record starting at each of them fills (0: none)."""
    field = r'("(?:[^"]|"")*+"|[^",\n]*+)'
    record = re.compile(",".join([field] * n_fields) + "\n")

    def plain(raw: str) -> str:
        return raw[1:-1].replace('""', '"') if raw.startswith('"') else raw

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("line_no")
        lines = table.column("line").to_pylist()
        text = "\n".join(lines) + "\n"
        starts = [0, *itertools.accumulate(len(line) + 1 for line in lines)]
        filled, fields = [], []
        for i, own in enumerate(table.column("own").to_pylist()):
            match = own and record.match(text, starts[i], starts[min(i + LONGEST, len(lines))])
            filled.append(bisect.bisect_left(starts, match.end()) - i if match else 0)
            fields.append([plain(f) for f in match.groups()] if match else None)
        table = pa.table({
            "file": table.column("file"), "chunk": table.column("chunk"), "line_no": table.column("line_no"),
            "filled": pa.array(filled, pa.int64()), "fields": pa.array(fields, pa.list_(pa.string())),
            "raw_line": pa.array([None if n else line for n, line in zip(filled, lines)], pa.string()),
            "own": table.column("own")})
        return table.filter(table.column("own")).drop(["own"])

    return find


def read_damaged_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Records of headed CSV files in which quotes may be missing: ``file_name``, ``line_no``, ``columns``, ``raw_line``.

    A sound record fills one or more whole lines, ``LONGEST`` at most, with one
    field for each of ``columns``; a field is quoted as a whole, quotes in it being
    doubled, or free of quotes.  After the header, reading goes line by line.  A
    sound record is taken whole.  A line that starts none is damaged: it is given
    out as ``raw_line``, with nothing in ``columns``, and reading goes on at the
    next one, so a missing quote costs one record.  ``line_no`` is the line where
    a record starts.  Empty fields are null.

    Records are looked for at all lines at once, in many tasks.  Which of them lie
    inside an earlier record is settled afterwards, from those of several lines
    only.  The session needs a checkpoint folder."""
    lines = _numbered_lines(spark, path).withColumn("chunk", F.floor(F.col("line_no") / CHUNK))
    # The first lines of a chunk may end a record of the chunk before.
    shared = lines.where(F.col("line_no") % CHUNK < LONGEST).withColumn("chunk", F.col("chunk") - 1)
    found = lines.withColumn("own", F.lit(True)).union(shared.withColumn("own", F.lit(False))).groupBy(
        "file", "chunk").applyInArrow(
        _records_from_lines(len(columns)),
        "file string, chunk long, line_no long, filled long, fields array<string>, raw_line string").checkpoint()
    spans = found.where("filled > 1").select("file", "line_no", (F.col("line_no") + F.col("filled") - 1).alias("last"))
    in_order = Window.partitionBy("file").orderBy("line_no")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", F.coalesce((reached < F.col("line_no")).cast("int"), F.lit(1)))
    # Records that overlap: the first counts, then the next one after its end.
    inside = F.aggregate(
        F.array_sort(F.collect_list(F.struct("line_no", "last"))),
        F.struct(F.lit(0).cast("long").alias("last"), F.array().cast("array<bigint>").alias("lines")),
        lambda seen, r: F.when(r["line_no"] > seen["last"], F.struct(
            r["last"].alias("last"), F.concat(seen["lines"], F.sequence(r["line_no"] + 1, r["last"])).alias("lines"))
        ).otherwise(seen), lambda seen: seen["lines"])
    covered = spans.withColumn("cluster", F.sum("apart").over(in_order)).groupBy("file", "cluster").agg(
        inside.alias("lines")).select("file", F.explode("lines").alias("line_no"))
    return _by_header(found.join(covered, ["file", "line_no"], "left_anti"), "chunk", columns, "raw_line")
