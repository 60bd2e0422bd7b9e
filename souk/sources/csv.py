"""CSV input and output with the conventions of spreadsheet exports.

Reading: a header line, fields quoted with ``"`` and inner quotes doubled, a
fixed number of fields per record (a short or long record fails the read).
Every field is read as text first; an empty field and the usual missing-value
tokens become NULL and only then are the declared types applied, so ``01037``
stays text unless a number is asked for.  A quoted empty field (``""``) holds
the empty string and stays one, so that tables with empty strings survive a
round trip through CSV.  ``multiline=True`` keeps newlines inside quoted fields;
large files are still read in splits, but each line is read three times, so use it
only for free-text tables.

Writing: a directory of part files with one header each, the same quoting,
NULL as an empty field and the empty string as ``""``.  The writer refuses a
target that holds any file the DataFrame reads, because overwriting a path that
is being read deletes the input before the job has finished reading it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.numeric import DECIMAL_TEXT, INTEGER_TEXT
from souk.functions.temporal import TIMESTAMP_TEXT
from souk.sources.position import POSITION, ROW_LABEL
from souk.sources.records import read_records

# Text that spreadsheet tools and pandas read as a missing value: the empty
# field and these tokens, compared exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Read-side marker for an unquoted empty field, so that a quoted empty field
# (written for the empty string) stays distinguishable from NULL.
_UNQUOTED_EMPTY = "\u0000"

_QUOTING = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _to_struct(types: T.StructType | Mapping[str, str] | None) -> dict[str, T.DataType]:
    if types is None:
        return {}
    if isinstance(types, T.StructType):
        return {f.name: f.dataType for f in types.fields}
    return {name: T._parse_datatype_string(t) for name, t in types.items()}


def _header(spark: SparkSession, path: str, multiline: bool) -> list[str]:
    """Column names from the header line, read by Spark without scanning data."""
    probe = (
        spark.read.options(**_QUOTING)
        .option("header", "true")
        .option("multiLine", str(multiline).lower())
        .option("inferSchema", "false")
        .csv(path)
    )
    return probe.columns


# An unquoted empty field is NULL, a quoted one empty text; a damaged record fails the read.
_STRICT = {**_QUOTING, "mode": "FAILFAST", "nullValue": _UNQUOTED_EMPTY, "emptyValue": ""}


def _text(spark: SparkSession, path: str | list[str], names: list[str]) -> DataFrame:
    """The fields of files in which each line is a record."""
    return (
        spark.read.options(**_STRICT)
        .option("header", "true")
        .option("enforceSchema", "false")
        # Records are parsed whole, so that a short or long one fails whichever columns are used.
        .option("columnPruning", "false")
        .schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
        .csv(path)
    )


def _multiline_text(spark: SparkSession, path: str | list[str], names: list[str]) -> DataFrame:
    """The fields of files with line breaks in quoted fields, and each record's position."""
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    fields = F.from_csv("_record", schema, {**_STRICT, "multiLine": "true", "lineSep": "\n"})
    # Generated rows need their record parsed, whichever columns are used.
    place = F.struct(F.col("_file").alias("file"), F.col("_row").alias("row"))
    return read_records(spark, path, names).select(place.alias(POSITION), F.inline(F.array(fields)))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    types: T.StructType | Mapping[str, str] | None = None,
    multiline: bool = False,
    missing: Iterable[str] = MISSING_TOKENS,
    position: bool = False,
    label_first: bool = False,
) -> DataFrame:
    """Read headed CSV into typed columns.

    ``types`` names the type of some columns (a StructType or ``{name: type}``);
    other columns stay text and pass through.  An unquoted empty field is NULL;
    other values found in ``missing`` become NULL before casting (pass
    ``missing=()`` to keep all text).  A value that does not fit its declared
    type fails the read.  With ``position`` the result has a ``_position``
    column ``(file, row)``: the file and the 0-based record index in it.
    With ``label_first`` the first column is marked as the row label, which
    profiles and duplicate tests leave out.
    """
    names = _header(spark, path, multiline)
    raw = _multiline_text(spark, path, names) if multiline else _text(spark, path, names)
    if position and not multiline:
        raw = raw.withColumn("_file", F.col("_metadata.file_path")).withColumn(
            "_block", F.col("_metadata.file_block_start")
        ).withColumn("_id", F.monotonically_increasing_id())
    declared = _to_struct(types)
    missing = [t for t in missing if t != ""]
    cols = []
    for n in names:
        c = F.col(f"`{n}`")
        if missing:
            c = F.when(c.isin(missing), F.lit(None).cast("string")).otherwise(c)
        if n in declared and declared[n] != T.StringType():
            c = c.cast(declared[n])
        cols.append(c.alias(n))
    if label_first:
        cols[0] = cols[0].alias(names[0], metadata={ROW_LABEL: True})
    if not position:
        return raw.select(*cols)
    if multiline:
        return raw.select(*cols, POSITION)
    return _with_csv_position(raw.select(*cols, "_file", "_block", "_id"))


def narrowest_types(df: DataFrame) -> dict[str, str]:
    """The narrowest of bigint, double and string that every value of each text column fits.

    Values count in full and a NULL fits any type.  One aggregate over all
    rows; only its single row comes back.
    """
    value = {c: F.col(f"`{c}`") for c in df.columns}
    misfits = df.agg(
        *[F.count_if(~(v.rlike(INTEGER_TEXT) & (v.isNull() | v.try_cast("bigint").isNotNull()))) for v in value.values()],
        *[F.count_if(~v.rlike(DECIMAL_TEXT)) for v in value.values()],
    ).first()
    pairs = zip(misfits[: len(df.columns)], misfits[len(df.columns) :], strict=True)
    return {c: "double" if i and not d else "string" if i else "bigint" for c, (i, d) in zip(df.columns, pairs, strict=True)}


def read_csv_inferred(spark: SparkSession, path: str | list[str], multiline: bool = False) -> DataFrame:
    """Read headed CSV whose columns nobody declared.

    Each column gets the narrowest type that all its values fit, however late
    in the file they stand; this takes one pass over the data before the read.
    """
    text = read_csv(spark, path, multiline=multiline)
    return read_csv(spark, path, narrowest_types(text), multiline=multiline)


def read_damaged_csv(spark: SparkSession, path: str, types: Mapping[str, str], missing: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Read headed CSV in which some records are damaged, setting those aside instead of failing.

    Returns the columns of ``types`` in the order of the header, then ``bad_record``,
    ``reason`` and ``file``. A bad record has NULL in all data columns and its exact
    text in ``bad_record``; its reason is ``fields`` if it has too few or too many of
    them, ``time`` if a value is no full and existing time, ``value`` if one fits no other
    type. A record is one line, so that damage never reaches the next one; a line
    equal to the header is taken for one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"))
    header = spark.read.option("lineSep", "\n").text(path).first()
    names = _header(spark, path, False)
    schema = ", ".join([*(f"`{n}` string" for n in names), "_bad string"])
    options = {**_QUOTING, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}
    records = lines.where(F.col("value") != (header.value if header else ""))
    # Generated rows are parsed once, not again for each field that is judged.
    rows = records.select("value", "file", F.explode(F.array(F.from_csv("value", schema, options))).alias("row"))
    missing = list(missing)
    text = {n: F.when(~F.col(f"row.`{n}`").isin(missing), F.col(f"row.`{n}`")) if missing else F.col(f"row.`{n}`") for n in names}
    typed, bad = {}, {"time": F.lit(False), "value": F.lit(False)}
    for n in names:
        kind = types.get(n, "string")
        typed[n] = text[n] if kind == "string" else text[n].try_cast(kind)
        if kind.startswith("timestamp"):
            typed[n] = F.when(text[n].rlike(TIMESTAMP_TEXT), typed[n])
        if kind != "string":
            reason = "time" if kind.startswith("timestamp") else "value"
            bad[reason] = bad[reason] | (text[n].isNotNull() & typed[n].isNull())
    reason = F.when(F.col("row._bad").isNotNull(), "fields").when(bad["time"], "time").when(bad["value"], "value")
    judged = rows.select("value", "file", reason.alias("reason"), *[typed[n].alias(n) for n in names])
    good = F.col("reason").isNull()
    return judged.select(
        *[F.when(good, F.col(f"`{n}`")).alias(n) for n in names], F.when(~good, F.col("value")).alias("bad_record"), "reason", "file"
    )


def load_damaged_csv(spark: SparkSession, path: str, types: Mapping[str, str], good: str, bad: str) -> DataFrame:
    """Write the good rows of ``path`` to ``good`` and the damaged records, each with its file, to ``bad``; return both kinds."""
    read = read_damaged_csv(spark, path, types)
    read.where("reason IS NULL").drop("bad_record", "reason", "file").write.parquet(good)
    read.where("reason IS NOT NULL").select("file", "bad_record", "reason").write.parquet(bad)
    kept, aside = spark.read.parquet(good), spark.read.parquet(bad).drop("file")
    return kept.unionByName(aside, allowMissingColumns=True)


def _with_csv_position(df: DataFrame) -> DataFrame:
    """Turn (file, split start, increasing id) into ``_position`` = (file, row).

    Records of one split are read by one task in file order, so their
    ``monotonically_increasing_id`` values are consecutive.  A record's index in
    its file is the number of records in earlier splits of that file plus its
    distance from the split's first id.  The per-split table has one row per
    input split and is broadcast: joined by a shuffle, all records of a split,
    or of a small file, would meet in one task.
    """
    from pyspark.sql import Window

    splits = df.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    splits = splits.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_file")
                .orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    out = df.join(F.broadcast(splits), ["_file", "_block"])
    return out.withColumn(
        POSITION,
        F.struct(
            F.col("_file").alias("file"),
            (F.col("_before") + F.col("_id") - F.col("_first")).alias("row"),
        ),
    ).drop("_file", "_block", "_id", "_first", "_before")


def _norm(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    while "//" in path:
        path = path.replace("//", "/")
    return path.rstrip("/")


def refuse_input_path(df: DataFrame, path: str) -> None:
    """Raise if ``path`` is, or lies above or below, a file that ``df`` reads."""
    target = _norm(path)
    for f in df.inputFiles():
        source = _norm(f)
        if source == target or source.startswith(target + "/") or target.startswith(source + "/"):
            raise ValueError(f"refusing to write {path}: it holds the input {f}")


def write_csv(
    df: DataFrame,
    path: str,
    leading: Iterable[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as headed CSV parts under ``path``.

    ``leading`` columns are written first, the rest keep their order.  Text is
    written as is (spaces, case, accents); NULL becomes an empty field and the
    empty string ``""``.  Timestamps keep microseconds.
    """
    refuse_input_path(df, path)
    leading = list(leading)
    ordered = df.select(*leading, *[c for c in df.columns if c not in leading])
    (
        ordered.write.options(**_QUOTING)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        .mode(mode)
        .csv(path)
    )
