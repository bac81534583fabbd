"""Atomic commits for outputs that span multiple folders."""

import json

from pyspark.sql import SparkSession

from recorte.errors import StoreError
from recorte.sinks.versioned import generate_version_name
from recorte.sources.filesystem import (
    list_child_names,
    exists,
    publish_text,
    qualify_path,
    read_text,
)


class EditionStore:
    """Manages the numbered editions (versions) of one `kind` of output under `root`.

    An edition is staged in the folder returned by `draft` and becomes visible when its metadata is published. Earlier
    editions remain readable, and uncommitted data from a crashed job is never read.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str):
        self.root = qualify_path(spark, root)
        self.kind = kind

    def latest(self) -> int:
        """Return the latest published edition number, or 0 if there is none."""
        names = (
            name.removesuffix(".json")
            for name in list_child_names(f"{self.root}/_{self.kind}")
        )
        return max((int(name) for name in names if name.isdecimal()), default=0)

    def description(self, edition: int | None = None) -> dict:
        """Return the published metadata for an edition, defaulting to the latest."""
        path = self._path(self.latest() if edition is None else edition)
        if not exists(path):
            raise StoreError(
                f"{self.root} holds no {self.kind}{'' if edition is None else f' number {edition}'}."
            )
        return json.loads(read_text(path))

    def draft(self) -> tuple[int, str]:
        """Return the next edition number and a unique name for its folder under `root`."""
        edition = self.latest() + 1
        return edition, generate_version_name(edition)

    def publish(self, edition: int, metadata: dict) -> None:
        """Commit a staged edition by publishing its metadata."""
        try:
            publish_text(self._path(edition), json.dumps(metadata))
        except FileExistsError:
            raise StoreError(
                f"Another job changed {self.root} meanwhile, so this change was not applied."
            ) from None

    def _path(self, edition: int) -> str:
        return f"{self.root}/_{self.kind}/{edition:08d}.json"
