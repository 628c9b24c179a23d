"""Auditing the archive: committed records, compaction, line errors, orphans and checkpoint health.

The archive's file listing carries, for each part file, the batch that
committed it in the sink manifest (null for files a reader must ignore). Only
manifest files are archive content; the rest are leftovers a glob over the
folder would wrongly read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.csv_fields import EMPTY_QUOTED, field_shapes, parse_csv_record, record_texts
from isobar.functions.fields import epoch_seconds
from isobar.schemas import RECORD_FIELDS

# Plain number forms the archive writer prints for doubles, and NaN.
_DOUBLE_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|\ANaN\z"
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def committed_lines(archive_files: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Lines of files listed in the sink manifest (non-null batch_id)."""
    manifest = archive_files.where(F.col("batch_id").isNotNull()).select("file_name")
    return archive_lines.join(manifest, "file_name", "left_semi")


def archive_read_committed(archive_files: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Committed archive lines parsed as typed records, one row per line."""
    lines = committed_lines(archive_files, archive_lines)
    return lines.select("file_name", "line_no", parse_csv_record(F.col("line")).alias("r")).select(
        "file_name", "line_no", *[f"r.{c}" for c in RECORD_FIELDS])


def archive_compaction(records: DataFrame) -> DataFrame:
    """Distinct typed records with their number of copies (null equals null, NaN equals NaN)."""
    return records.groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def write_compacted(compacted: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write compacted records as a typed Parquet table that replaces the CSV for readers."""
    compacted.write.mode(mode).parquet(path)


def archive_line_errors(archive_files: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Committed lines that do not read back as a clean five-field record, with the first problem.

    The field layout and field texts are computed once per line in their own
    projection; the checks then only read them.
    """
    lines = committed_lines(archive_files, archive_lines)
    staged = lines.select("file_name", "line_no", field_shapes(F.col("line")).alias("shapes"),
                          record_texts(F.col("line")).alias("texts"))
    shapes = F.col("shapes")

    def present(i: int) -> Column:
        shape = F.get(shapes, i)
        return (shape != "") & (shape != EMPTY_QUOTED)

    def bad_double(i: int) -> Column:
        return present(i) & ~F.coalesce(F.col("texts")[f"f{i + 1}"].rlike(_DOUBLE_TEXT), F.lit(False))

    def bad_int(i: int) -> Column:
        text = F.col("texts")[f"f{i + 1}"]
        fits = F.coalesce(text.rlike(_INT_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))
        return present(i) & ~fits

    problem = (F.when(F.size(shapes) != 5, "field_count")
               .when(F.forall(shapes, lambda s: s == ""), "all_null")
               .when(bad_double(0) | bad_double(1) | bad_int(2) | bad_int(3), "bad_value"))
    return (staged.select("file_name", "line_no", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def orphan_archive_files(archive_files: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Files outside the manifest, their line count and how many lines repeat committed text."""
    orphans = archive_files.where(F.col("batch_id").isNull()).select("file_name", "size_bytes")
    committed_text = committed_lines(archive_files, archive_lines).select("line").distinct()
    orphan_lines = archive_lines.join(orphans.select("file_name"), "file_name", "left_semi")
    marked = orphan_lines.join(committed_text.withColumn("_seen", F.lit(True)), "line", "left")
    per_file = marked.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                               F.count(F.when(F.col("_seen"), 1)).alias("repeated"))
    return (orphans.join(per_file, "file_name", "left")
            .select("file_name", "size_bytes", F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("repeated", F.lit(0)).alias("repeated")))


def committed_offsets(stream_commits: DataFrame) -> DataFrame:
    """Per (topic, partition): end_offset of the highest committed batch (the resume point)."""
    done = stream_commits.where(F.col("committed_at").isNotNull())
    last = done.groupBy("topic", "partition").agg(
        F.max_by("end_offset", "batch_id").alias("committed_offset"))
    return last


def consumer_lag(messages: DataFrame, stream_commits: DataFrame) -> DataFrame:
    """Per topic partition: end of the topic, the committed offset and the lag between them."""
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return (ends.join(committed_offsets(stream_commits), ["topic", "partition"], "left")
            .select("topic", "partition", "end_offset",
                    F.coalesce("committed_offset", F.lit(0).cast("bigint")).alias("committed_offset"))
            .withColumn("lag", F.col("end_offset") - F.col("committed_offset")))


def batch_throughput(stream_commits: DataFrame) -> DataFrame:
    """Per committed micro-batch: offsets read, partitions, planning and commit times, rate."""
    per_batch = (stream_commits.groupBy("batch_id")
                 .agg(F.sum(F.col("end_offset") - F.col("start_offset")).cast("bigint").alias("offsets"),
                      F.count(F.lit(1)).alias("partitions"), F.min("planned_at").alias("planned_at"),
                      F.max("committed_at").alias("committed_at"))
                 .where(F.col("committed_at").isNotNull()))
    duration = epoch_seconds(F.col("committed_at")) - epoch_seconds(F.col("planned_at"))
    return (per_batch.withColumn("duration_s", duration)
            .withColumn("rate", F.when(F.col("duration_s") > 0, F.col("offsets") / F.col("duration_s"))))


def checkpoint_offset_audit(stream_commits: DataFrame) -> DataFrame:
    """Per topic partition: do the committed offset ranges follow one another without gaps or overlaps?

    Committed rows (non-null committed_at) are ordered by batch; a range that starts
    after the previous range's end leaves a gap (offsets never archived), one that
    starts before it overlaps (offsets archived twice). The log holds one row per
    batch and partition, so the per-partition window is bounded by the batch count.
    """
    done = stream_commits.where(F.col("committed_at").isNotNull()).dropDuplicates(["batch_id", "topic", "partition"])
    w = Window.partitionBy("topic", "partition").orderBy("batch_id")
    steps = done.select("topic", "partition", "batch_id", "start_offset", "end_offset",
                        F.lag("end_offset").over(w).alias("prev_end"))
    return (steps.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.min_by("start_offset", "batch_id").alias("first_offset"),
                 F.max_by("end_offset", "batch_id").alias("committed_offset"),
                 F.sum(F.col("end_offset") - F.col("start_offset")).cast("bigint").alias("covered_offsets"),
                 F.count(F.when(F.col("start_offset") > F.col("prev_end"), 1)).alias("gaps"),
                 F.count(F.when(F.col("start_offset") < F.col("prev_end"), 1)).alias("overlaps")))


def checkpoint_manifest_reconcile(stream_commits: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Per batch id: committed?, files in the manifest, and whether the two agree."""
    commits = stream_commits.groupBy("batch_id").agg(
        F.max(F.col("committed_at").isNotNull()).alias("committed"))
    files = (archive_files.where(F.col("batch_id").isNotNull())
             .groupBy("batch_id").agg(F.count(F.lit(1)).alias("files")))
    both = commits.join(files, "batch_id", "full_outer").select(
        "batch_id", F.coalesce("committed", F.lit(False)).alias("committed"),
        F.coalesce("files", F.lit(0)).alias("files"))
    status = (F.when(F.col("committed") & (F.col("files") > 0), "ok")
              .when(F.col("committed"), "committed_without_files")
              .when(F.col("files") > 0, "files_without_commit")
              .otherwise("pending"))
    return both.withColumn("status", status)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB) for the checkpoint and manifest audits.

CONSUMER_LAG_SQL = r"""
WITH ends AS (
  SELECT topic, partition, MAX("offset") + 1 AS end_offset FROM messages GROUP BY 1, 2
), committed AS (
  SELECT topic, partition, arg_max(end_offset, batch_id) AS committed_offset
  FROM stream_commits WHERE committed_at IS NOT NULL GROUP BY 1, 2
)
SELECT e.topic, e.partition, e.end_offset, COALESCE(c.committed_offset, 0) AS committed_offset,
  e.end_offset - COALESCE(c.committed_offset, 0) AS lag
FROM ends e LEFT JOIN committed c USING (topic, partition)"""

BATCH_THROUGHPUT_SQL = r"""
SELECT batch_id, offsets, partitions, planned_at, committed_at, duration_s,
  CASE WHEN duration_s > 0 THEN offsets / duration_s END AS rate
FROM (
  SELECT batch_id, CAST(SUM(end_offset - start_offset) AS BIGINT) AS offsets, COUNT(*) AS partitions,
    MIN(planned_at) AS planned_at, MAX(committed_at) AS committed_at,
    epoch(MAX(committed_at)) - epoch(MIN(planned_at)) AS duration_s
  FROM stream_commits GROUP BY batch_id)
WHERE committed_at IS NOT NULL"""

CHECKPOINT_MANIFEST_RECONCILE_SQL = r"""
WITH c AS (
  SELECT batch_id, bool_or(committed_at IS NOT NULL) AS committed FROM stream_commits GROUP BY 1
), f AS (
  SELECT batch_id, COUNT(*) AS files FROM archive_files WHERE batch_id IS NOT NULL GROUP BY 1
), b AS (
  SELECT COALESCE(c.batch_id, f.batch_id) AS batch_id, COALESCE(c.committed, false) AS committed,
    COALESCE(f.files, 0) AS files
  FROM c FULL OUTER JOIN f ON c.batch_id = f.batch_id
)
SELECT batch_id, committed, files,
  CASE WHEN committed AND files > 0 THEN 'ok' WHEN committed THEN 'committed_without_files'
       WHEN files > 0 THEN 'files_without_commit' ELSE 'pending' END AS status
FROM b"""

ORPHAN_ARCHIVE_FILES_SQL = r"""
WITH committed_text AS (
  SELECT DISTINCT l.line FROM archive_lines l JOIN archive_files f USING (file_name) WHERE f.batch_id IS NOT NULL
)
SELECT f.file_name, f.size_bytes, COUNT(l.line_no) AS lines,
  COUNT(l.line_no) FILTER (WHERE l.line IN (SELECT line FROM committed_text)) AS repeated
FROM archive_files f LEFT JOIN archive_lines l USING (file_name)
WHERE f.batch_id IS NULL GROUP BY f.file_name, f.size_bytes"""

CHECKPOINT_OFFSET_AUDIT_SQL = r"""
WITH done AS (
  SELECT DISTINCT batch_id, topic, partition, start_offset, end_offset
  FROM stream_commits WHERE committed_at IS NOT NULL
), steps AS (
  SELECT *, LAG(end_offset) OVER (PARTITION BY topic, partition ORDER BY batch_id) AS prev_end FROM done
)
SELECT topic, partition, COUNT(*) AS batches, arg_min(start_offset, batch_id) AS first_offset,
  arg_max(end_offset, batch_id) AS committed_offset, CAST(SUM(end_offset - start_offset) AS BIGINT) AS covered_offsets,
  COUNT(*) FILTER (WHERE start_offset > prev_end) AS gaps, COUNT(*) FILTER (WHERE start_offset < prev_end) AS overlaps
FROM steps GROUP BY topic, partition"""
