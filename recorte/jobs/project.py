"""Main entry point. A project is a directory with a settings file and a municipality list, and is also its store root."""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recorte.datasets import (
    DATASETS,
    EMPLOYERS,
    EMPLOYMENT_LINKS,
    MOVEMENTS,
    REGISTRY,
    Dataset,
)
from recorte.errors import SettingsError
from recorte.frames import union_all
from recorte.functions.sizes import sum_if_all_known
from recorte.jobs.extract import extract
from recorte.jobs.validate import validate_store
from recorte.operators.cohort import Cohort
from recorte.operators.periods import collect_time_axis
from recorte.plans.dry_run import dry_run as write_plans
from recorte.plans.sizing import estimate_cell_reads
from recorte.settings import SETTINGS_FILE, Settings, SettingsFile
from recorte.sinks.store import Store
from recorte.sources.filesystem import exists, qualify_path, read_text
from recorte.sources.mirror import open_sources
from recorte.sources.municipality_list import read_municipality_list
from recorte.sources.tables import Sources

JOBS = {
    "rais": (EMPLOYMENT_LINKS, EMPLOYERS),
    "caged": (MOVEMENTS,),
    "cnpj": (REGISTRY,),
    "all": DATASETS,
}


def _get_job_datasets(job: str) -> Sequence[Dataset]:
    if job not in JOBS:
        raise SettingsError(f"Unknown job {job!r}; choose from {', '.join(JOBS)}.")
    return JOBS[job]


@dataclass(frozen=True)
class Project:
    """The inputs and configuration needed to run jobs against one store."""

    sources: Sources
    cohort: Cohort
    store: Store
    settings: Settings

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        root: str,
        source_folder: str | None = None,
        inline: Iterable[str] = (),
    ) -> "Project":
        """Load the optional `<root>/config.json` and the municipality list it references, raising if either is invalid.

        The `inline` codes are used only if the list file does not exist. Source tables are read from `source_folder`,
        which may be a mirror, or from the `fontes` config key, which maps table names to locations as `Sources` expects.
        """
        store = Store(spark, root)
        settings_file = f"{store.root}/{SETTINGS_FILE}"
        config = (
            SettingsFile(read_text(settings_file))
            if exists(settings_file)
            else SettingsFile()
        )
        list_file = qualify_path(spark, posixpath.join(store.root, config.list_file))
        if exists(list_file):
            cohort = Cohort.from_list(
                read_municipality_list(spark, list_file), config.batch_size
            )
        else:
            cohort = Cohort.from_codes(spark, inline, config.batch_size)
        sources = open_sources(
            spark,
            source_folder,
            config.locations,
            config.company_buckets,
            config.ledger,
        )
        return cls(sources, cohort.require_valid(), store, config.settings)

    def run(self, job: str = "all", dry_run: bool = False) -> DataFrame:
        """Run one of `JOBS` and return its cells. A dry run only writes and returns the plan."""
        if dry_run:
            return write_plans(
                self.sources,
                self.cohort,
                self.settings,
                self.store.control_folder,
                _get_job_datasets(job),
            )
        return extract(
            self.sources, self.cohort, self.store, self.settings, _get_job_datasets(job)
        )

    def estimate(self, job: str = "all") -> DataFrame:
        """Estimate the source `row_groups`, `linhas` and `bytes` scanned for the selected cells, per `tipo` and `lote`."""
        estimates = []
        for dataset in _get_job_datasets(job):
            periods = collect_time_axis(
                self.sources.calendar(dataset),
                dataset,
                self.settings.bounds(dataset.grain),
            )
            estimates.append(
                estimate_cell_reads(
                    self.sources, dataset, periods, self.cohort
                ).withColumn("tipo", lit(dataset.tipo))
            )
        totals = (
            sum_if_all_known(name).alias(name)
            for name in ("row_groups", "linhas", "bytes")
        )
        return union_all(estimates).groupBy("tipo", "lote").agg(*totals)

    def validate(self) -> DataFrame:
        """Validate the store and return its index."""
        return validate_store(self.store, self.cohort)
