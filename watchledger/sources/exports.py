"""Publish exports at stable paths for downstream systems."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from watchledger.files import Folder

EXPORTS_DIR = "exports"

# Incomplete and superseded exports go in a separate directory so that consumers never read them.
_STALE_EXPORTS_DIR = "_stale_exports"
STALE_EXPORTS_GLOB = f"{_STALE_EXPORTS_DIR}/*"


def publish_export(
    spark: SparkSession, root: str, name: str, write: Callable[[str], None]
) -> str:
    """Stage an export with ``write``, move it to ``ROOT/exports/NAME`` and return that path.

    ``exports`` never contains a partial export or files left over from a previous one. Like all
    data in a store, the previous export is archived rather than deleted.
    """
    root_dir = Folder(spark, root)
    version = uuid.uuid4().hex
    staging_path = f"{_STALE_EXPORTS_DIR}/draft-{version}"
    target_path = f"{EXPORTS_DIR}/{name}"
    write(f"{root_dir.path}/{staging_path}")
    Folder(spark, f"{root}/{EXPORTS_DIR}").create()
    if root_dir.holds(target_path):
        root_dir.rename(target_path, f"{_STALE_EXPORTS_DIR}/{name}-{version}")
    root_dir.rename(staging_path, target_path)
    return f"{root_dir.path}/{target_path}"
