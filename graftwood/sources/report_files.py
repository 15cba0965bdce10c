"""Read and write text reports. A report's run is identified by its header line or its ``run_id=<id>`` directory."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from graftwood.functions.report_text import NAME, RUN
from graftwood.functions.stages import stage_rank
from graftwood.operators.small_tables import create_local_df
from graftwood.settings import Run
from graftwood.sources.tables import SCHEMAS, conform_to_schema, try_read_parquet

RUN_PARTITION_PATTERN = r"/run_id=(-?[0-9]+)/"

_HEADING, _BLOCKS, _APPENDIX = range(3)


class Reports(NamedTuple):
    """Rows in the ``run_reports`` schema. Text input also gives run metadata (``runs``) and skipped files (``set_aside``)."""

    rows: DataFrame
    runs: DataFrame | None = None
    set_aside: DataFrame | None = None


def format_run_header(run: Run) -> str:
    """Format the report header line, which holds the run's metadata as JSON."""
    return f"{RUN}={json.dumps(run.record())}"


def write_report_files(
    lines: DataFrame,
    path: str,
    mode: str = "errorifexists",
    header_lines: Sequence[str] = (),
    appendix: DataFrame | None = None,
) -> None:
    """Write report lines as one file per run, or as a single file if there is no ``run_id`` column.

    Forests come first, then the selection, the generations, and any other stages by name. Values round-trip
    exactly, and a null rate is written as NaN. Single-file output may start with ``header_lines`` and end with the
    ``text`` column of ``appendix``, ordered by ``sort_key``.
    """
    partition_cols = [name for name in lines.columns if name == "run_id"]
    has_value = col("caption").endswith("=") & (col("line_no") > 1)
    value = when(has_value, coalesce(col("value").cast("string"), lit("NaN")))
    text_df = lines.withColumns(
        {"section": lit(_BLOCKS), "text": concat_ws("", "caption", value)}
    )
    sort_cols = [
        *partition_cols,
        "section",
        stage_rank(col("stage")).asc_nulls_last(),
        "stage",
        "line_no",
    ]
    if header_lines:
        header_df = create_local_df(
            lines.sparkSession,
            [(_HEADING, "\n".join(header_lines))],
            "section int, text string",
        )
        text_df = text_df.unionByName(header_df, True)
    if appendix is not None:
        text_df = text_df.unionByName(
            appendix.select(lit(_APPENDIX).alias("section"), "sort_key", "text"), True
        )
        sort_cols.append("sort_key")
    (
        text_df.repartition(*partition_cols or [1])
        .sortWithinPartitions(*sort_cols)
        .select(*partition_cols, "text")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .text(path)
    )


def read_reports(
    spark: SparkSession,
    location: str,
    run_id_pattern: str = RUN_PARTITION_PATTERN,
    keep_unnamed: bool = True,
) -> Reports:
    """Read reports from a Parquet table, or recursively from a directory of text files with one report per file.

    A file's run ID comes from its header, falling back to the number that ``run_id_pattern`` captures in its path. A
    file with neither uses a hash of its path as its run ID, or is listed in ``set_aside`` if ``keep_unnamed`` is false.
    Files with no report block are listed there too. ``written_at`` is the file's modification time, and ``report_id``
    is a hash of its path and that timestamp. Parquet files stored alongside the reports are ignored.
    """
    table = try_read_parquet(spark, location)
    if table is not None and "body" in table.columns:
        return Reports(conform_to_schema(table, "run_reports"))
    path = col("path")
    body = col("body")
    run_id = col("run_id")
    run_header = from_json(
        regexp_extract(body, rf"\A{RUN}=(\{{.*)", 1), SCHEMAS["experiment_runs"]
    )
    files = (
        spark.read.text(location, wholetext=True, recursiveFileLookup=True)
        .filter(~col("_metadata.file_name").endswith(".parquet"))
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_modification_time AS written_at",
            "value AS body",
        )
        .withColumns({"report_id": xxhash64(path, "written_at"), "run": run_header})
        .withColumn(
            "run_id",
            coalesce(
                "run.run_id", regexp_extract(path, run_id_pattern, 1).try_cast("bigint")
            ),
        )
    )
    is_unknown_run = run_id.isNull() & lit(not keep_unnamed)
    reason = when(~body.rlike(rf"(?:\A|\n){NAME}=[^\n]*+\n"), "no_block").when(
        is_unknown_run, "unknown_run"
    )
    latest_header = max_by("run", struct("written_at", "report_id")).alias("run")
    return Reports(
        files.filter(~is_unknown_run).select(
            "report_id",
            coalesce(run_id, xxhash64(path)).alias("run_id"),
            "written_at",
            "body",
        ),
        files.filter(col("run.run_id").isNotNull())
        .groupBy(run_id)
        .agg(latest_header)
        .select("run.*"),
        files.select(path, reason.alias("reason")).dropna(),
    )
