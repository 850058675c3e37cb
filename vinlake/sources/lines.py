"""Raw response lines: reading, stripping, strict parsing and flattening.

Every function works on a DataFrame of lines with an order column and never
collects it, so a scan of many gzipped files spreads over the cluster (one task
per gzip file, since gzip cannot be split) and the parse is a narrow map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinlake.functions.json import is_strict_json, leading_objects, read_response, record_texts
from vinlake.functions.text import strip_json, strip_unicode, vin_key


def read_jsonl_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON Lines files (gzipped or plain, globs allowed) as (line_id,
    file_name, line_no, line), what the bronze layer takes.

    ``line_no`` counts a file's lines from 1; ``line_id`` orders lines by file
    name, then line.  A missing path fails the job.  Gzip files are read whole
    by one task each, so many files give many tasks; a first pass over the
    files counts the lines of each block.
    """
    raw = spark.read.text([paths] if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    # One row per block of a file: where its lines begin, and the file's place by name.
    blocks = raw.groupBy("file_name", "block").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    in_file = Window.partitionBy("file_name").orderBy("block")
    blocks = blocks.select(
        "file_name",
        "block",
        (F.sum("n").over(in_file) - F.col("n") - F.col("first_id") + 1).alias("shift"),
        F.dense_rank().over(Window.orderBy("file_name")).cast("bigint").alias("file_no"),
    )
    line_no = F.col("id") + F.col("shift")
    return raw.join(blocks, ["file_name", "block"]).select(
        (F.shiftleft("file_no", 36) + line_no).alias("line_id"), "file_name", line_no.alias("line_no"), "line"
    )


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``text`` (the line stripped of Unicode white space) and ``kind``:
    'blank' for an empty stripped line, 'valid' for exactly one strict JSON
    value, 'malformed' otherwise."""
    text = strip_json(line_col)
    return lines.withColumn("text", text).withColumn(
        "kind",
        F.when(F.col("text") == "", F.lit("blank"))
        .when(is_strict_json(F.col("text")), F.lit("valid"))
        .otherwise(F.lit("malformed")),
    )


def scan_lines(lines: DataFrame, order_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Non-blank lines, stripped: (order_col, text), repeats kept."""
    text = strip_unicode(F.col(line_col))
    return lines.select(F.col(order_col), text.alias("text")).filter(F.col("text") != "")


def parse_json_lines(lines: DataFrame, order_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Well-formed non-blank lines as (order_col, value), value being the
    stripped line's JSON text; malformed lines are dropped whole."""
    return (
        classify_lines(lines.select(order_col, line_col), line_col)
        .filter(F.col("kind") == "valid")
        .select(order_col, F.col("text").alias("value"))
    )


def rejected_lines(
    lines: DataFrame,
    keep: tuple[str, ...] = ("line_id", "file_name", "line_no"),
    line_col: str = "line",
) -> DataFrame:
    """Non-blank lines that are not one strict JSON value: ``keep`` columns and
    the line as stored, unstripped, as ``text``."""
    return (
        classify_lines(lines.select(*keep, line_col), line_col)
        .filter(F.col("kind") == "malformed")
        .select(*keep, F.col(line_col).alias("text"))
    )


def salvaged_records(lines: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Complete records at the start of malformed ``lines`` (of
    ``rejected_lines``), up to the first fault: ``line_id``, ``idx``, ``record``,
    its key ``sent_vin``, and ``is_new`` when it has a key that ``known_keys``
    (``sent_vin``, each once) lacks."""
    found = lines.select("line_id", F.posexplode(leading_objects(strip_unicode(F.col("text")))).alias("idx", "record"))
    keyed = found.withColumn("sent_vin", vin_key(read_response(F.col("record"))["search_criteria"]))
    known = known_keys.select("sent_vin", F.lit(True).alias("_known"))
    is_new = (F.col("sent_vin") != "") & F.col("_known").isNull()
    return keyed.join(known, "sent_vin", "left").select("line_id", "idx", "record", "sent_vin", is_new.alias("is_new"))


def flatten_records(parsed: DataFrame, order_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Records of parsed lines: (order_col, idx, record).  An array line gives
    one record per element (``[]`` none), any other value one record with
    idx 0.  Only the outer array is opened."""
    return parsed.select(
        F.col(order_col),
        F.posexplode(record_texts(F.col(value_col))).alias("idx", "record"),
    )


def bronze_records(lines: DataFrame, order_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Strip, strictly parse and flatten lines into bronze records
    (order_col, idx, record); every record is kept, non-objects included."""
    return flatten_records(parse_json_lines(lines, order_col, line_col), order_col)


def read_records(bronze: DataFrame, keep: tuple[str, ...] = ("line_id", "idx")) -> DataFrame:
    """Bronze records read once: ``keep`` columns, record, search_criteria,
    results and malformed (see ``read_response``).

    The fields come out of a one-element generator.  Catalyst never pushes a
    filter on generated columns below the generator, so a later filter on
    ``malformed`` does not copy the JSON parse into the filter: each record
    is parsed exactly once."""
    one = F.array(F.struct(read_response(F.col("record")).alias("_r")))
    return bronze.select(*keep, "record", F.inline(one)).select(
        *keep, "record", "_r.search_criteria", "_r.results", "_r.malformed"
    )


def split_rejects(bronze: DataFrame, keep: tuple[str, ...] = ("line_id", "idx")) -> tuple[DataFrame, DataFrame]:
    """Split bronze records into (readable objects with search_criteria and
    results, rejects as ``keep`` and record).  Rejects are non-objects and
    objects whose Results is present but is not a list of objects or nulls;
    objects without Results are readable."""
    read = read_records(bronze, keep)
    return (
        read.filter(~F.col("malformed")).select(*keep, "search_criteria", "results"),
        read.filter(F.col("malformed")).select(*keep, "record"),
    )


def split_lines(lines: DataFrame, every_line: tuple[str, ...] = ()) -> DataFrame:
    """One pass over ``lines`` (line_id, file_name, line_no, line) giving both
    bronze records and quarantined lines, told apart by ``kind``:

    * 'record': one row per record of a well-formed line (idx its position,
      record its JSON text);
    * 'malformed': one row per malformed line, idx -1, record the line as
      stored.

    Blank lines give nothing.  Every line is stripped and checked once.

    ``every_line`` may name other columns of ``lines`` in place of file_name and
    line_no.  All rows then carry them, and a line without records gives a row
    of kind 'empty'.
    """
    places = every_line or ("file_name", "line_no")
    c = classify_lines(lines.select("line_id", *places, "line"))
    kind = F.col("kind")
    outputs = (
        F.when(kind == "valid", record_texts(F.col("text")))
        .when(kind == "malformed", F.array(F.col("line")))
        .otherwise(F.array().cast("array<string>"))
    )
    explode = F.posexplode_outer if every_line else F.posexplode
    out = c.select(
        "line_id", *places,
        F.when(kind == "valid", F.lit("record")).otherwise(F.lit("malformed")).alias("kind"),
        explode(outputs).alias("idx", "record"),
    )
    if every_line:
        out = out.withColumn("kind", F.when(F.col("idx").isNull(), F.lit("empty")).otherwise(F.col("kind")))
    return out.withColumn("idx", F.when(F.col("kind") == "malformed", F.lit(-1)).otherwise(F.col("idx")))


def ingest_lines(lines: DataFrame, every_line: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``split_lines`` with the fields that silver reads of a record:
    search_criteria, results and malformed.  Each record is parsed once, and the
    raw lines are scanned a single time."""
    places = every_line or ("file_name", "line_no")
    out = split_lines(lines, every_line)
    parsed = F.array(F.struct(read_response(F.when(F.col("kind") == "record", F.col("record"))).alias("_r")))
    return out.select("*", F.inline(parsed)).select(
        "kind", "line_id", "idx", "record",
        *(F.col(p) if every_line else F.when(F.col("kind") == "malformed", F.col(p)).alias(p) for p in places),
        F.col("_r.search_criteria").alias("search_criteria"),
        F.col("_r.results").alias("results"),
        F.coalesce(F.col("_r.malformed"), F.lit(True)).alias("malformed"),
    )


def file_ingest_counts(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Per source file: lines, blank_lines, malformed_lines and records (an
    array line counting its elements).  One narrow pass and one aggregation."""
    c = classify_lines(lines.select(file_col, line_col), line_col)
    n_records = F.when(
        F.col("kind") == "valid",
        F.when(F.col("text").startswith("["), F.size(record_texts(F.col("text")))).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    return c.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
        F.sum(n_records).cast("bigint").alias("records"),
    )
