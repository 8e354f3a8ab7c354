"""What the nightly drop files tell over time: whether they arrived whole, how
the registry changed from drop to drop, and which files a figure comes from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.functions.cleaning import year_month
from kennel.plans.drops import log_entries, passed_data_lines
from kennel.plans.report import SERIES_ENTRIES_BY_ACTIVITY, SERIES_ENTRIES_BY_MONTH
from kennel.schemas import REGISTRY_COLUMNS
from kennel.sources.drops import ACTIVITY_FEED, HEALTH_FEED, LINE_PLACE, REGISTRY_FEED, rows_from_values


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and MD5 of every file, from lines sorted by file and number; one line is held at a time."""
    name, size, digest = None, 0, hashlib.md5(usedforsecurity=False)

    def finished():
        return pa.RecordBatch.from_pydict({"drop_file": [name], "received_bytes": [size], "received_md5": [digest.hexdigest()]})

    for batch in batches:
        for file, line in zip(batch.column("drop_file").to_pylist(), batch.column("line").to_pylist()):
            if file != name:
                if name is not None:
                    yield finished()
                name, size, digest = file, 0, hashlib.md5(usedforsecurity=False)
            data = (line or "").encode("utf-8") + b"\n"
            digest.update(data)
            size += len(data)
    if name is not None:
        yield finished()


def received_files(lines: DataFrame) -> DataFrame:
    """(drop_file, received_bytes, received_md5) of every file, each line ended by one line feed."""
    ordered = (lines.select("drop_file", "line_no", "line").repartition("drop_file")
               .sortWithinPartitions("drop_file", "line_no").select("drop_file", "line"))
    return ordered.mapInArrow(_checksums, "drop_file string, received_bytes long, received_md5 string")


def delivery_completeness_check(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every delivered or announced file with its status: (drop_file, status, sent_bytes, received_bytes).

    ``manifest`` is the sender's list (drop_file, sent_bytes, sent_md5); a NULL
    there is not compared. The status is the first that holds of: missing,
    unlisted, partial (fewer bytes than sent), surplus (more), altered (another
    checksum), complete.
    """
    sent = manifest.select("drop_file", "sent_bytes", "sent_md5", F.lit(True).alias("listed"))
    both = sent.join(received_files(lines), "drop_file", "full")
    size, sent_size = F.col("received_bytes"), F.col("sent_bytes")
    status = (F.when(size.isNull(), "missing").when(F.col("listed").isNull(), "unlisted")
              .when(size < sent_size, "partial").when(size > sent_size, "surplus")
              .when(F.col("received_md5") != F.lower("sent_md5"), "altered").otherwise("complete"))
    return both.select("drop_file", status.alias("status"), "sent_bytes", "received_bytes")


def registered_rows(lines: DataFrame) -> DataFrame:
    """Registry rows of passed files with the place of their line and when it landed."""
    return rows_from_values(passed_data_lines(lines, REGISTRY_FEED), REGISTRY_FEED, ("received_at", *LINE_PLACE))


def registry_history(lines: DataFrame) -> DataFrame:
    """Every version of each registry entry: (owner_id, pet_id, version, owner_age_group, pet_type, valid_from, valid_to).

    Rows come from registry files that pass their gate, in the order in which
    they landed. An (owner, pet) pair gets a new version whenever its age band or
    type differs from the row before, NULLs being equal; the last version has no
    ``valid_to``.

    A pair may be sent again every night. So the rows of each file are compared
    first, and only its first row and its changes go on to be compared over time.
    """
    rows = registered_rows(lines)
    held = F.struct("owner_age_group", "pet_type")

    def changes(rows: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy("owner_id", "pet_id", *within).orderBy("received_at", "drop_file", "line_no")
        return (rows.withColumn("before", F.lag(held).over(order))
                .where(F.col("before").isNull() | ~held.eqNullSafe(F.col("before"))).drop("before"))

    versions = changes(changes(rows, "received_at", "drop_file"))
    order = Window.partitionBy("owner_id", "pet_id").orderBy("received_at", "drop_file", "line_no")
    return versions.select(
        "owner_id", "pet_id", F.row_number().over(order).cast("long").alias("version"), "owner_age_group", "pet_type",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to"))


def entries_as_registered(lines: DataFrame) -> DataFrame:
    """Every entry of passed log files with what was registered for its pet when it landed.

    Returns (drop_file, line_no, source, pet_id, date, activity_type, owner_id,
    owner_age_group, pet_type, registered_at). The registry row is the last one
    that had landed by then; without one the last four columns are NULL.

    Files land at a moment, so the registry is looked up once per pet and moment,
    not per entry: a pet with much of the log costs one row for each file.
    """
    keep = ("received_at", *LINE_PLACE)
    entries = log_entries(passed_data_lines(lines, ACTIVITY_FEED, HEALTH_FEED), keep)
    details = F.struct(*LINE_PLACE, "owner_id", "owner_age_group", "pet_type", F.col("received_at").alias("registered_at"))
    moments = (registered_rows(lines).select("pet_id", "received_at", details.alias("row"))
               .unionByName(entries.where(F.col("pet_id").isNotNull()).select("pet_id", "received_at"), allowMissingColumns=True)
               .groupBy("pet_id", "received_at").agg(F.max("row").alias("row")))
    so_far = Window.partitionBy("pet_id").orderBy("received_at")
    known = moments.select("pet_id", "received_at", F.last("row", ignorenulls=True).over(so_far).alias("row"))
    return entries.join(known, ["pet_id", "received_at"], "left").select(
        "drop_file", "line_no", "source", "pet_id", "date", "activity_type",
        *(F.col(f"row.{c}").alias(c) for c in ("owner_id", "owner_age_group", "pet_type", "registered_at")))


def figure_source_trace(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """The files behind the entry counts of the report that is built from drop files.

    Returns (series, category, drop_file, lines, rows): how many of a file's
    lines count in a category, and the consolidated rows they make, one per
    listing of their pet. Registry rows without an entry are one row per series
    without category and file.
    """
    entries = log_entries(passed_data_lines(lines, ACTIVITY_FEED, HEALTH_FEED)).where(F.col("pet_id").isNotNull())
    listed = (registry.select(*REGISTRY_COLUMNS).unionByName(registered_rows(lines).select(*REGISTRY_COLUMNS))
              .groupBy("pet_id").agg(F.count("*").alias("listed")))
    per_pet = (entries.groupBy("pet_id", "drop_file", year_month("date").alias("year_month"), "activity_type")
               .agg(F.count("*").alias("lines")))
    by_month = F.grouping_id() == 1
    traced = (per_pet.join(listed, "pet_id")
              .groupingSets([["drop_file", "year_month"], ["drop_file", "activity_type"]], "drop_file", "year_month", "activity_type")
              .agg(F.when(by_month, SERIES_ENTRIES_BY_MONTH).otherwise(SERIES_ENTRIES_BY_ACTIVITY).alias("series"),
                   F.when(by_month, F.col("year_month")).otherwise(F.col("activity_type")).alias("category"),
                   F.sum("lines").alias("lines"), F.sum(F.col("lines") * F.col("listed")).alias("rows"))
              .select("series", "category", "drop_file", "lines", "rows"))
    padding = (listed.join(per_pet.select("pet_id").distinct(), "pet_id", "left_anti").agg(F.sum("listed").alias("rows"))
               .where("rows > 0").select(
                   F.explode(F.array(F.lit(SERIES_ENTRIES_BY_MONTH), F.lit(SERIES_ENTRIES_BY_ACTIVITY))).alias("series"),
                   F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("drop_file"),
                   F.lit(0).cast("long").alias("lines"), "rows"))
    return traced.unionByName(padding)
