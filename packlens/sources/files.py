"""Metadata file I/O and directory listings on any Hadoop file system. Never deletes files."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

SETTINGS_FILE = "_settings.json"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching ``pattern``, or None if nothing matches."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches ``pattern``."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file. Raise ``FileExistsError`` if it already exists."""
    publish(spark, path, json.dumps(content, indent=1).encode())


def publish(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish_draft(spark, staging_path, path)


def publish_draft(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to ``path``, failing if the target already exists."""
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, draft)[1], target
    ):
        raise FileExistsError(path)


def check_settings(spark: SparkSession, folder: str, **settings: Any) -> bool:
    """Return whether ``folder`` is pinned to ``settings``. Raise ``ValueError`` on a mismatch."""
    path = f"{folder}/{SETTINGS_FILE}"
    if not is_file(spark, path):
        return False
    if (pinned_settings := read_json(spark, path)) != _stringify_settings(settings):
        raise ValueError(f"{folder} was made with other settings: {pinned_settings}")
    return True


def pin_settings(spark: SparkSession, folder: str, **settings: Any) -> None:
    """Save the first run's settings in ``folder`` and reject later runs with different settings."""
    if not check_settings(spark, folder, **settings):
        publish_json(spark, f"{folder}/{SETTINGS_FILE}", _stringify_settings(settings))


def _stringify_settings(settings: dict[str, Any]) -> dict[str, str]:
    return {name: str(value) for name, value in settings.items()}
