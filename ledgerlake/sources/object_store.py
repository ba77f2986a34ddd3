"""Reading landed files by bucket and key from an S3-compatible object store.

The store is reached through Hadoop's ``s3a`` file system, so every executor
reads its own objects straight from the store; the endpoint and path-style
addressing (needed by most self-hosted S3-compatible stores) travel as
reader options, which Spark applies to the Hadoop settings of that read
only.  A ``file`` store maps buckets to folders under a root, which is how
the same code is exercised without a store.

Objects come back in the ``(file_name, line_no, line)`` shape of landed
files, so the landed CSV and JSON Lines readers apply unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ObjectStore:
    """Where objects live and how to reach them.

    ``scheme`` is ``s3a`` for an S3-compatible store or ``file`` for buckets
    kept as folders under ``root``.  Credentials are best left to the
    cluster's credential providers; pass them here only for a store that has
    none.
    """

    scheme: str = "s3a"
    endpoint: str | None = None
    path_style: bool = True
    root: str = ""
    access_key: str | None = None
    secret_key: str | None = None

    def uri(self, bucket: str, key: str) -> str:
        key = key.lstrip("/")
        if self.scheme == "file":
            return f"file://{self.root.rstrip('/')}/{bucket}/{key}"
        return f"{self.scheme}://{bucket}/{key}"

    def bucket_prefix(self, bucket: str) -> str:
        """The start of an object's path, scheme removed, before its key."""
        if self.scheme == "file":
            return f"/{self.root.strip('/')}/{bucket}/"
        return f"/{bucket}/"

    def options(self) -> dict[str, str]:
        if self.scheme != "s3a":
            return {}
        opts = {"fs.s3a.path.style.access": str(self.path_style).lower()}
        if self.endpoint:
            opts["fs.s3a.endpoint"] = self.endpoint
        if self.access_key and self.secret_key:
            opts["fs.s3a.access.key"] = self.access_key
            opts["fs.s3a.secret.key"] = self.secret_key
        return opts


def read_object_lines(spark: SparkSession, store: ObjectStore, bucket: str, key: str) -> DataFrame:
    """The lines of the objects at ``key`` (one object, or every object below a prefix).

    Returns ``file_name`` (the object key within the bucket) and ``line``.
    Large objects are split, so no task holds a whole one.
    """
    reader = spark.read.options(**store.options()).option("lineSep", "\n")
    if key.endswith("/"):
        reader = reader.option("recursiveFileLookup", "true")
    no_scheme = F.regexp_replace(F.col("_metadata.file_path"), "^[a-z0-9]+:/*", "/")
    name = F.regexp_replace(no_scheme, "^" + _escape_regex(store.bucket_prefix(bucket)), "")
    return reader.text(store.uri(bucket, key)).select(name.alias("file_name"), F.col("value").alias("line"))


def object_manifest(spark: SparkSession, store: ObjectStore, bucket: str, prefix: str) -> DataFrame:
    """Every object below ``prefix``: key, size in bytes, last change and SHA-256.

    Listing and hashing run on the executors, one object per row; the bytes of
    an object are hashed by the task that reads it and never reach the driver.
    Comparing the manifests of a source and a copy (same key, same size, same
    digest) verifies the copy.
    """
    files = (
        spark.read.options(**store.options())
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(store.uri(bucket, prefix))
    )
    no_scheme = F.regexp_replace(F.col("path"), "^[a-z0-9]+:/*", "/")
    key = F.regexp_replace(no_scheme, "^" + _escape_regex(store.bucket_prefix(bucket)), "")
    return files.select(
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
