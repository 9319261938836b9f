"""Encrypted off-site replica of the archive, synced incrementally by sending only the batches that differ.

Each row is encrypted with AES-GCM in the task that reads it, so no plaintext reaches the remote site and any
tampering is detected. A sync adds one directory, and the latest copy of a batch supersedes earlier ones.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from supplytrace.operators.skew import (
    lookup_join,
    sort_with_salting,
    estimate_num_partitions,
)
from supplytrace.operators.tables import conform_to_schema
from supplytrace.schema import TEXT, TableSpec, extended, build_schema
from supplytrace.scratch import materialize
from supplytrace.session import configure_session, create_small_df
from supplytrace.sources.archive import Archive
from supplytrace.sources.files import CommitLog, FileSystem
from supplytrace.sources.table import create_parquet_writer

KDF_ITERATIONS = 210_000
KEY_BYTES = 32


class OffsiteCopy:
    """Encrypted replica of one table's archive under ``root``.

    The key is derived from ``passphrase`` and never stored. Only a salt and a check value are persisted,
    so an incorrect passphrase is rejected before any data is read or written.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, passphrase: str
    ):
        if not passphrase.strip():
            raise ValueError(
                "The off-site copy needs a passphrase, and none was given."
            )
        self._spark = configure_session(spark)
        self._spec = spec
        self._files = FileSystem(spark, root)
        self._syncs = CommitLog(spark, f"{root}/{spec.name}")
        last_sync = self._syncs.newest()
        salt = last_sync.note["salt"] if last_sync else secrets.token_hex(16)
        key_material = hashlib.pbkdf2_hmac(
            "sha512", passphrase.encode(), salt.encode(), KDF_ITERATIONS
        )
        self._note = {"salt": salt, "check": key_material[KEY_BYTES:].hex()}
        if last_sync and not hmac.compare_digest(
            last_sync.note["check"], self._note["check"]
        ):
            raise ValueError(
                f"The off-site copy of {spec} was made with another passphrase."
            )
        # Pass the key as a DataFrame row to keep it out of query plans, and thus event logs and error messages.
        self._key = create_small_df(spark, [(key_material[:KEY_BYTES],)], "key binary")

    def sync(self, archive: Archive) -> DataFrame:
        """Send new or changed batches, and return each ``batch_id`` with its ``action``: sent, resent or skipped.

        A batch is resent if the replica's decryptable rows do not match the archive.
        """
        archive_df = archive.read()
        synced_df = create_small_df(
            self._spark,
            [(name, True) for name in self.folders()],
            "folder string, held boolean",
        )
        checksums_match = F.col("wanted") == F.col("found")
        action = (
            F.when(F.col("held").isNull(), "sent")
            .when(checksums_match, "skipped")
            .otherwise("resent")
        )
        plan_df = materialize(
            _compute_batch_checksums(archive_df, "wanted")
            .join(_compute_batch_checksums(self.read(), "found"), "_batch_id", "left")
            .withColumn("folder", _folder())
            .join(synced_df, "folder", "left")
            .select(
                "_batch_id",
                action.alias("action"),
                F.col("wanted")[0].cast("long").alias("row_count"),
            )
        )
        pending_df = plan_df.filter("action <> 'skipped'")
        (row_count,) = pending_df.agg(F.sum("row_count")).first()
        if row_count:
            self._send(
                lookup_join(archive_df, pending_df, ["_batch_id"], "left_semi"),
                row_count,
            )
        return plan_df.select(F.col("_batch_id").alias("batch_id"), "action")

    def read(self) -> DataFrame:
        """Return the decrypted rows in the raw schema. Corrupt rows are skipped until the next sync repairs them."""
        paths = self.folders().values()
        reader = self._spark.read.schema("sealed binary").option(
            "ignoreCorruptFiles", True
        )
        encrypted_df = (
            reader.parquet(*paths)
            if paths
            else create_small_df(self._spark, [], "sealed binary")
        )
        decrypted_df = encrypted_df.select(
            F.try_aes_decrypt("sealed", self._key.scalar()).cast("string").alias("text")
        ).dropna()
        parsed_df = decrypted_df.select(
            F.from_json("text", self._sealed_schema()).alias("row")
        ).select("row.*")
        return conform_to_schema(parsed_df, self._spec.raw_schema)

    def folders(self) -> dict[str, str]:
        """Map the SHA-256 hash of each batch id to the path of the batch's latest copy."""
        paths = (
            path
            for sync in self._syncs.paths().values()
            for path in self._files.matching(f"{sync}/folder=*")
        )
        return {path.rpartition("=")[2]: path for path in paths}

    def _send(self, df: DataFrame, row_count: int) -> None:
        """Encrypt and write rows, sorting by folder first to avoid shuffling the larger ciphertext."""
        sorted_df = sort_with_salting(
            df.withColumn("folder", _folder()),
            ["folder", self._spec.key],
            estimate_num_partitions(df, row_count),
        )
        schema = self._sealed_schema()
        plaintext_df = conform_to_schema(sorted_df, extended(schema, folder=TEXT))
        ciphertext = F.aes_encrypt(
            F.to_json(F.struct(*schema.names)), self._key.scalar()
        )
        with self._syncs.writing() as sync:
            writer = create_parquet_writer(
                plaintext_df.select("folder", ciphertext.alias("sealed"))
            )
            writer.partitionBy("folder").parquet(sync.path, compression="none")
            sync.note.update(self._note)

    def _sealed_schema(self) -> StructType:
        """Return the payload schema, with dates and timestamps as strings because JSON would drop microseconds."""
        temporal_types = (DateType(), TimestampType())
        return build_schema(
            **{
                f.name: TEXT if f.dataType in temporal_types else f.dataType
                for f in self._spec.raw_schema
            }
        )


def _folder() -> Column:
    return F.sha2("_batch_id", 256)


def _compute_batch_checksums(df: DataFrame, output_col: str) -> DataFrame:
    """Compute an order-independent checksum per batch: its row count and the sum of its row hashes."""
    return df.groupBy("_batch_id").agg(
        F.array(
            F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28, 0)"))
        ).alias(output_col)
    )
