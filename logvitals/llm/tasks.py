"""Helpers for running this package's Python code on executors."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from logvitals.llm import arrays
from logvitals.sources.scratch import hadoop_path, shared_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_shipped_to: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    app_id = spark.sparkContext.applicationId
    if app_id not in _shipped_to:
        _ship_library(spark)
        _shipped_to.add(app_id)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Large inputs already have enough and are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def sanitise_text(text: Column | str = "text") -> Column:
    """Prepare text for Python tasks by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_batches(
    documents: DataFrame, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies ``batch_fn`` to ``text`` in batches of a few megabytes, never splitting a text."""
    prepare_session(documents.sparkSession)

    @arrow_udf(return_type)
    def batch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[batch_slice]) for batch_slice in arrays.iter_slices(texts)]
        )

    # Marked nondeterministic only to stop the optimiser from re-evaluating the UDF for each use of its result.
    return batch_udf.asNondeterministic()(sanitise_text())


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which the executors already have.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_uri = f"{shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    file_system, path = hadoop_path(spark, archive_uri)
    stream = file_system.create(path, False)
    stream.write(buffer.getvalue())
    stream.close()
    file_system.deleteOnExit(path)
    spark.sparkContext.addPyFile(archive_uri)
