"""Session setup for steps that run Python code on executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from paycanon.session import set_defaults, apply_performance_defaults
from paycanon.sources import filesystem
from paycanon.sources.scratch import library_folder

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Distribute this package to Python workers and limit the size of the Arrow batches they receive."""
    set_defaults(
        apply_performance_defaults(spark),
        {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20},
    )
    package_dir = Path(__file__).parent
    with _prepare_lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
        if package_dir.is_dir() and spark.sparkContext not in _prepared_contexts:
            archive_path = f"{library_folder(spark)}/code-{uuid.uuid4().hex}.zip"
            filesystem.write_bytes(spark, archive_path, _archive_package(package_dir))
            spark.sparkContext.addPyFile(archive_path)
            _prepared_contexts.add(spark.sparkContext)
    return spark


def _archive_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
