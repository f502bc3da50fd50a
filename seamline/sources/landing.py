"""Landing export files into append-only, all-text raw tables.

Layout under ``raw_root``::

    raw_root/<TABLE>/run=<run id>/<group>/  rows landed by one run
    raw_root/_ledger/<run id>/              files landed by one run (Parquet)

A run writes its rows to folders of its own and then its ledger rows, in one small file: that is the commit, for all
tables at once. Readers (``read_raw_table``) see only runs that the ledger names, so a run that stopped midway is
invisible, and its files are landed again next time, once. A reload commits in the same way; from then on its runs stand
in for everything that was landed before. Nothing is deleted.

Files are read line by line with Spark's text reader, which splits a large file over many tasks. A CSV record may hold
line ends within its cells: files of several splits are surveyed first, to know which splits begin within a cell, and a
record that crosses a border is put together from its pieces afterwards.

Records are parsed with the standard library: a JSON value that is itself an object or array is kept as JSON text in the
exporter's own serialisation, which Spark's JSON reader would re-format.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The parsing helpers below run inside Python workers. Shipping them by value
# means workers need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEDGER_SCHEMA = ("table_name string, source_file string, rows_landed bigint, loaded_at string, run_id string, "
                 "replaces boolean, run_no bigint")
LANDED = ["table_name", "source_file", "rows_landed"]
#: So many files are opened together; their paths are all that the driver holds of them.
FILES_AT_ONCE = 2000
ROWS_AT_ONCE = 1_000
DELIMITERS = (",", ";")
BYTE_ORDER_MARK = "\ufeff"
COLUMNS_KEY = "__columns__"
_NON_ALNUM = re.compile(r"[^0-9A-Za-z]+")
RUN_DATE = r"^\d{4}-\d{2}-\d{2}$"


def normalise_name(name: str) -> str:
    """Upper-case and turn each run of non-alphanumeric characters into '_'."""
    return _NON_ALNUM.sub("_", name.strip()).upper()


def table_name_col(source_file: str):
    """The folder before the run date names a file's table; without a run date, the first folder."""
    parts = F.split(source_file, "/")
    dated = F.array_position(F.transform(parts, lambda p: p.rlike(RUN_DATE)), True)
    return F.upper(F.regexp_replace(F.get(parts, F.greatest(dated - 2, F.lit(0)).cast("int")), "[^0-9A-Za-z]+", "_"))


# -- records --------------------------------------------------------------------

def _text(value):
    if value is None:
        return None
    if isinstance(value, (dict, list)):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def json_record(line: str) -> str:
    """A JSONL record as flat {NAME: text} JSON, with the whole record beside it."""
    obj = json.loads(line)
    rec = {normalise_name(k): _text(v) for k, v in obj.items()}
    return json.dumps(rec | {"_RAW_JSON": json.dumps(obj, ensure_ascii=False)}, ensure_ascii=False)


def delimiter_of(line: str) -> str:
    return ";" if line.count(";") > line.count(",") else ","


def ends_in_cell(line: str, within: bool, delimiter: str) -> bool:
    """Whether a quoted cell is still open at the end of ``line``; ``within`` tells whether one was at its start."""
    if '"' not in line:
        return within
    start = 0
    if within:
        closed = re.match(r'(?:[^"]|"")*+"', line)
        if not closed:
            return True
        start = closed.end()
    # A quote opens a cell only at its start.
    opening = re.compile(rf'{delimiter}"((?:[^"]|"")*+)("?)')
    rest = line[start:] if within else delimiter + line
    return any(not end for _, end in opening.findall(rest))


def csv_records(lines: Iterator[str], within: bool, delimiter: str) -> Iterator[tuple[str, bool, bool]]:
    """Lines joined into records: each with whether its start and its end lie in these lines."""
    held, begun = [], not within
    for line in lines:
        held.append(line)
        within = ends_in_cell(line, within, delimiter)
        if not within:
            yield "\n".join(held), begun, True
            held, begun = [], True
    if held:
        yield "\n".join(held), begun, False


def csv_row(record: str, names: list[str], delimiter: str) -> str | None:
    """A record as {NAME: text} JSON; None for a blank one. Empty cells are null."""
    values = next(csv.reader([record], delimiter=delimiter), [])
    if not any(v.strip() for v in values):
        return None
    return json.dumps({n: v or None for n, v in zip(names, values, strict=False)}, ensure_ascii=False)


# -- tasks ----------------------------------------------------------------------

def splits_of(batches) -> Iterator[tuple[str, int, Iterator[str]]]:
    """Path, start and lines of each split of a file, as a stream."""
    rows = (row for pdf in batches for row in zip(pdf["path"], pdf["block"], pdf["value"], strict=True))
    for (path, block), lines in groupby(rows, key=itemgetter(0, 1)):
        texts = (value for _, _, value in lines)
        if block == 0:
            texts = chain([next(texts).removeprefix(BYTE_ORDER_MARK)], texts)
        yield path, block, texts


def take_header(lines: Iterator[str]) -> str:
    """The first record, taken off ``lines``. Titles may hold line ends too."""
    first = header = next(lines)
    while ends_in_cell(header, False, delimiter_of(first)) and (more := next(lines, None)) is not None:
        header += "\n" + more
    return header


def header_of(record: str) -> tuple[str, list[str]]:
    delimiter = delimiter_of(record.split("\n", 1)[0])
    return delimiter, [normalise_name(h) for h in next(csv.reader([record], delimiter=delimiter), [])]


def survey(batches):
    """mapInPandas body, over large CSV files: what is known of each split without the ones before it.

    The header if it is the first, and whether it ends within a cell, for either delimiter and either beginning.
    """
    for path, block, lines in splits_of(batches):
        header = take_header(lines) if block == 0 else None
        state = {(delimiter, within): within for delimiter in DELIMITERS for within in (False, True)}
        for line in lines:
            if '"' in line:
                state = {key: ends_in_cell(line, now, key[0]) for key, now in state.items()}
        yield pd.DataFrame({"path": [path], "block": [block], "header": [header], "ends": [list(state.values())]})


def parse_lines(batches, large: dict[str, "LargeFile"]):
    """mapInPandas body: lines to records, and to pieces of the records that cross a split's border.

    A CSV file also yields a record that lists its column names, so that one without rows still adds its columns.
    """
    csv.field_size_limit(sys.maxsize)

    def of_csv(path, block, lines):
        delimiter, names = header_of(take_header(lines) if block == 0 else large[path].header)
        if block == 0:
            yield path, json.dumps(dict.fromkeys(names) | {COLUMNS_KEY: "all"}), None, None, None
        for record, begun, ended in csv_records(lines, path in large and block in large[path].begin_in_cell, delimiter):
            if begun and (ended or path not in large):
                if row := csv_row(record, names, delimiter):
                    yield path, row, None, None, None
            else:
                yield path, None, block, begun, record

    def of_split(path, block, lines):
        if path.endswith(".csv"):
            return of_csv(path, block, lines)
        return ((path, json_record(line), None, None, None) for line in lines if line.strip())

    for path, block, lines in splits_of(batches):
        for part in batched(of_split(path, block, lines), ROWS_AT_ONCE):
            yield pd.DataFrame(part, columns=["path", "record", "block", "begun", "piece"]).astype({"block": "Int64", "begun": "boolean"})


def join_pieces(pdf: pd.DataFrame, large: dict[str, "LargeFile"]) -> pd.DataFrame:
    """The records of one file that cross borders between its splits."""
    csv.field_size_limit(sys.maxsize)
    path = pdf["path"].iloc[0]
    delimiter, names = header_of(large[path].header)
    lines = "\n".join(pdf.sort_values(["block", "begun"])["piece"]).split("\n")
    rows = [csv_row(record, names, delimiter) for record, _, _ in csv_records(iter(lines), False, delimiter)]
    return pd.DataFrame([(path, row) for row in rows if row], columns=["path", "record"])


# -- files ----------------------------------------------------------------------

def relative_path(landing_root: str, path: str = "path"):
    """The column ``path``, relative to ``landing_root``."""
    root = landing_root.rstrip("/").split(":", 1)[-1].rstrip("/")
    return F.regexp_extract(F.col(path), r"^.*?" + re.escape(root) + r"/(.*)$", 1)


def is_export(source_file: str):
    return F.col(source_file).endswith(".jsonl") | F.col(source_file).endswith(".csv")


def list_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every JSONL or CSV file under ``landing_root`` with its path relative to it. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_root.rstrip("/"))
    return files.select("path", relative_path(landing_root).alias("source_file")).where(is_export("source_file"))


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Columns path, block (where the split begins), whole (the file is one split) and value, in file order."""
    # Characters that would act as a pattern are escaped.
    texts = spark.read.text([re.sub(r"([{}\[\]*?\\])", r"\\\1", p) for p in paths], lineSep="\n")
    # Here the path comes percent-encoded, with a plus sign as itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return texts.select(path.alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        (F.col("_metadata.file_block_length") >= F.col("_metadata.file_size")).alias("whole"), "value")


@dataclass(frozen=True)
class LargeFile:
    """A CSV file of several splits: its header record, and the splits that begin within a cell."""
    header: str
    begin_in_cell: frozenset[int]


def fixed_splits(spark: SparkSession) -> SparkSession:
    """A session that splits the same files alike each time, also when executors come or go."""
    session = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.shuffle.partitions"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return session


def large_csv_files(lines: DataFrame) -> dict[str, LargeFile]:
    parts = lines.where(~F.col("whole") & F.col("path").endswith(".csv")).drop("whole")
    # One row for each split of the files read together.
    found = parts.mapInPandas(survey, "path string, block bigint, header string, ends array<boolean>").collect()
    out = {}
    for path, splits in groupby(sorted(found, key=itemgetter("path", "block")), key=itemgetter("path")):
        within, begin_in_cell, header = False, set(), None
        for split in splits:
            header = header or split["header"]
            if within:
                begin_in_cell.add(split["block"])
            within = split["ends"][2 * DELIMITERS.index(header_of(header)[0]) + within]
        out[path] = LargeFile(header, frozenset(begin_in_cell))
    return out


def records_of(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Columns path and record ({NAME: text} as JSON) of the files at ``paths``."""
    lines = read_lines(fixed_splits(spark), paths)
    large = large_csv_files(lines) if any(p.endswith(".csv") for p in paths) else {}
    parsed = lines.drop("whole").mapInPandas(
        lambda batches: parse_lines(batches, large), "path string, record string, block bigint, begun boolean, piece string")
    records = parsed.where(F.col("record").isNotNull()).select("path", "record")
    if not large:
        return records
    # At most two pieces for each split.
    pieces = parsed.where(F.col("piece").isNotNull()).groupBy("path").applyInPandas(
        lambda pdf: join_pieces(pdf, large), "path string, record string")
    return records.union(pieces)


# -- runs -----------------------------------------------------------------------

def read_ledger(spark: SparkSession, raw_root: str) -> DataFrame:
    path = f"{raw_root.rstrip('/')}/_ledger"
    try:
        return spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    except Exception as exc:  # no run has committed yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def append_records(spark: SparkSession, files: dict[str, str], folder: str, loaded_at: str) -> dict[str, int]:
    """Write the rows of ``files`` (relative path by path) to ``folder``; return how many each has."""
    records = records_of(spark, list(files)).withColumn("fields", F.from_json("record", "map<string,string>")).persist()
    try:
        # Column names are schema metadata: bounded by the distinct source fields.
        names = sorted(r[0] for r in records.select(F.explode(F.map_keys("fields"))).distinct().collect())
        rows = records.where(~F.map_contains_key("fields", COLUMNS_KEY))
        source = spark.createDataFrame(list(files.items()), "path string, source_file string")
        rows.join(F.broadcast(source), "path").select(
            *[F.col("fields")[c].alias(c) for c in names if c != COLUMNS_KEY], F.lit(loaded_at).alias("_LOADED_AT"),
            F.col("source_file").alias("_SOURCE_FILE")).write.parquet(folder)
        counts = rows.groupBy("path").agg(F.count("*").alias("rows_landed")).collect()
        return {files[r["path"]]: r["rows_landed"] for r in counts}
    finally:
        records.unpersist()


def land(spark: SparkSession, files: DataFrame, raw_root: str, loaded_at: dt.datetime | None = None, replaces: bool = False) -> DataFrame:
    """Land ``files`` (path, source_file) in one run and return its ledger rows (LANDED).

    With ``replaces`` the run stands in for everything landed before in the tables that these files belong to.
    """
    raw_root = raw_root.rstrip("/")
    stamp = (loaded_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    run_id = uuid.uuid4().hex[:12]
    # Files may arrive while the run goes on; it lands those that it has listed.
    listing = f"{raw_root}/_listings/{run_id}"
    files.select("path", "source_file", table_name_col("source_file").alias("table_name")).write.parquet(f"{listing}/files")
    listed = spark.read.parquet(f"{listing}/files")
    tables = listed.groupBy("table_name").count().collect()
    if not tables:
        return spark.createDataFrame([], LEDGER_SCHEMA).select(LANDED)
    for table, n_files in tables:
        groups = -(-n_files // FILES_AT_ONCE)
        for group in range(groups):
            some = listed.where((F.col("table_name") == table) & (F.pmod(F.xxhash64("path"), F.lit(groups)) == group))
            found = {r["path"]: r["source_file"] for r in some.collect()}
            if found:
                counts = append_records(spark, found, f"{raw_root}/{table}/run={run_id}/{group}", stamp)
                rows = [(table, f, counts.get(f, 0)) for f in found.values()]
                spark.createDataFrame(rows, "table_name string, source_file string, rows_landed bigint").write.parquet(f"{listing}/{table}/{group}")
    landed = spark.read.option("recursiveFileLookup", "true").parquet(*(f"{listing}/{t}" for t, _ in tables))
    run_no = (read_ledger(spark, raw_root).agg(F.max("run_no")).first()[0] or 0) + 1
    landed.select(*LANDED, F.lit(stamp).alias("loaded_at"), F.lit(run_id).alias("run_id"), F.lit(replaces).alias("replaces"),
                  F.lit(run_no).cast("bigint").alias("run_no")).coalesce(1).write.parquet(f"{raw_root}/_ledger/{run_id}")
    return read_ledger(spark, raw_root).where(F.col("run_id") == run_id).select(LANDED)


def not_landed(files: DataFrame, raw_root: str) -> DataFrame:
    return files.join(read_ledger(files.sparkSession, raw_root).select("source_file"), "source_file", "left_anti")


def land_new_files(spark: SparkSession, landing_root: str, raw_root: str, loaded_at: dt.datetime | None = None,
                   reload: str | None = None) -> DataFrame:
    """Land every file under ``landing_root`` not yet in the ledger; return one row per landed file.

    ``reload`` names a raw table to make anew from all its files instead; other tables are left alone. Readers see the
    old rows until the new ones are committed.
    """
    files = list_files(spark, landing_root)
    if reload:
        return land(spark, files.where(table_name_col("source_file") == reload), raw_root, loaded_at, replaces=True)
    return land(spark, not_landed(files, raw_root), raw_root, loaded_at)


def reload_raw_tables(spark: SparkSession, landing_root: str, raw_root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Make every raw table that has files under ``landing_root`` anew from all of them, in one commit.

    One row per table: table_name, files_loaded, rows_loaded and rows_in_table (counted in the table afterwards).
    """
    landed = land(spark, list_files(spark, landing_root), raw_root, loaded_at, replaces=True)
    loaded = landed.groupBy("table_name").agg(F.count("*").alias("files_loaded"), F.sum("rows_landed").alias("rows_loaded"))
    tables = [r["table_name"] for r in loaded.select("table_name").collect()]
    if not tables:
        return loaded.withColumn("rows_in_table", F.lit(0).cast("bigint"))
    held = reduce(DataFrame.union, (read_raw_table(spark, raw_root, t).agg(F.count("*").alias("rows_in_table")).withColumn(
        "table_name", F.lit(t)) for t in tables))
    return loaded.join(held, "table_name")


def read_raw_table(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """A raw table as committed: the rows of its runs since its last reload, schemas merged."""
    raw_root = raw_root.rstrip("/")
    # One row per landing run: bounded by the number of runs, not by the data.
    runs = read_ledger(spark, raw_root).where(F.col("table_name") == table).groupBy("run_id").agg(
        F.max("run_no").alias("run_no"), F.max("replaces").alias("replaces")).orderBy("run_no").collect()
    first = max((i for i, r in enumerate(runs) if r["replaces"]), default=0)
    paths = [f"{raw_root}/{table}/run={r['run_id']}" for r in runs[first:]]
    if not paths:
        raise ValueError(f"raw table {table} has no landed rows under {raw_root}")
    return spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(*paths)
