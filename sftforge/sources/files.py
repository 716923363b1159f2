"""Readers for the file layouts the jobs produce and consume.

* Trainer output folders ``<root>/<run_id>/<entry>/trainer_state.json``
  become the checkpoint listing table (``path, run_id, entry_name,
  modified_at, state_json``) through the ``binaryFile`` source, so many runs
  are listed and read by one distributed scan.
* JSON Lines example folders ``<root>/split=<s>/part-*.json`` become the
  stored-examples table (``split, part_file, line_no, text``).  Each part
  file is read whole and split into lines, which numbers lines exactly in
  file order; part files are bounded in size by the writer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sftforge.session import write_table

STATE_FILE = "trainer_state.json"


def read_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """The checkpoint listing of every run below ``root``, one row per entry that holds a file.

    Entries without a state file have a null ``state_json``. Only state files are opened:
    the scan that finds the entries reads names and times, not the weights.
    """
    base = re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*:)?/*", "", root).rstrip("/")
    inside = rf"^(.*?/\Q{base}\E/([^/]+)/([^/]+))/(.+)$"
    part = lambda i: F.regexp_extract("path", inside, i)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    entries = (
        files.load(root)
        .filter(part(4) != "")
        .groupBy(part(1).alias("path"), part(2).alias("run_id"), part(3).alias("entry_name"))
        .agg(F.max("modificationTime").alias("modified_at"))
    )
    states = (
        files.option("pathGlobFilter", STATE_FILE)
        .load(root)
        .filter(part(4) == STATE_FILE)
        .select(part(1).alias("path"), F.decode("content", "UTF-8").alias("state_json"))
    )
    return entries.join(states, "path", "left")


def read_split_folders(spark: SparkSession, root: str) -> DataFrame:
    """``split, text`` of the JSON Lines below ``root/split=<split>/``; the schema is fixed, so no pass infers it."""
    return spark.read.schema("text string, split string").json(root).select("split", "text")


def number_stored_examples(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """``split, row_no, text`` of the JSON Lines below ``root/split=<split>/``, numbered from 0 in each split.

    Rows follow the files by name and each file from top to bottom. Large files are read in parts by many
    tasks: rows are numbered within their part, and each part starts after the rows of all earlier parts. The parts are
    counted from one written scan (``work_dir``), so numbers and counts agree. Every line keeps its number, also one without a text.
    """
    place = ["split", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.schema("text string, split string").json(root)
    rows = write_table(lines.select(*place, F.monotonically_increasing_id().alias("id"), "text"), work_dir)
    parts = rows.groupBy("split", "file", "start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("split").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("split", "file", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(parts, ["split", "file", "start"]).select("split", (F.col("id") + F.col("shift")).alias("row_no"), "text")


def read_example_folders(spark: SparkSession, root: str) -> DataFrame:
    """Stored examples under ``root/split=<s>/`` with their file and 0-based line number."""
    whole = (
        spark.read.text(root, wholetext=True)
        .select("split", F.col("_metadata.file_name").alias("part_file"), "value")
    )
    lines = whole.select(
        "split", "part_file", F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line")
    ).filter(F.col("line") != "")
    return lines.select(
        "split",
        "part_file",
        F.col("line_no").cast("long").alias("line_no"),
        F.get_json_object("line", "$.text").alias("text"),
    )
