"""Model weights files, snapshotted at job start and distributed to each executor once."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallyframe.runtime import qualify_path, shared_folder
from tallyframe.sources.storage import open_file, open_root, read_file

_BLOCK_BYTES = 8 << 20

_distribution_lock = threading.Lock()


@dataclass(frozen=True)
class DistributedWeights:
    """A version of a weights file, identified by its SHA-256 digest. Every executor has a copy on local disk."""

    sha256: str

    @property
    def name(self) -> str:
        return f"{self.sha256}.weights"

    def read(self) -> bytes:
        """Read the local copy and verify its checksum."""
        content = Path(SparkFiles.get(self.name)).read_bytes()
        if sha256(content).hexdigest() != self.sha256:
            raise OSError(f"This machine's copy of {self.name} is damaged.")
        return content


WeightsFile = str | DistributedWeights


def read_weights_bytes(weights: WeightsFile) -> bytes:
    """Return the bytes of distributed weights, or the current contents of the file at a path."""
    return (
        weights.read()
        if isinstance(weights, DistributedWeights)
        else read_file(weights)
    )


def distribute_weights(spark: SparkSession, weights: WeightsFile) -> DistributedWeights:
    """Snapshot a weights file and distribute it to the executors. Raises immediately if the file is missing.

    Only the submitting machine needs access to the path. The file is opened once and hashed while it is copied to the
    shared folder, so the digest matches the copy even if the original changes. Executors, including replacements for
    lost ones, fetch the copy before their first task. A version this application has already distributed is not resent.
    """
    if isinstance(weights, DistributedWeights):
        return weights
    folder = f"{shared_folder(spark)}/weights"
    digest = sha256()
    file_system, base_path = open_root(folder)
    file_system.create_dir(base_path)
    temp_path = f"{base_path}/{uuid4().hex}.draft"
    with open_file(
        qualify_path(spark, weights)
    ) as source, file_system.open_output_stream(temp_path) as target:
        while block := source.read(_BLOCK_BYTES):
            digest.update(block)
            target.write(block)
    distributed = DistributedWeights(digest.hexdigest())
    with _distribution_lock:
        if any(
            name.endswith(distributed.name) for name in spark.sparkContext.listFiles
        ):
            file_system.delete_file(temp_path)
        else:
            file_system.move(temp_path, f"{base_path}/{distributed.name}")
            spark.sparkContext.addFile(f"{folder}/{distributed.name}")
    return distributed
