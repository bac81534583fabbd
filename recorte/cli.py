"""Command-line interface: `python -m recorte <command>` or `spark-submit recorte/__main__.py <command>`."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from recorte import __version__
from recorte.errors import RecorteError, StoreError
from recorte.functions.names import cell_path
from recorte.jobs.export import export_store, verify_export
from recorte.jobs.fleet_extract import extract_stores
from recorte.jobs.project import JOBS, Project
from recorte.operators.inventory import filter_valid_file_names
from recorte.session import build_session
from recorte.sinks.pool import Pool
from recorte.sources.mirror import Mirror, open_sources
from recorte.sources.tables import Sources
from recorte.stores import gathering
from recorte.stores.replicas import FileFolder
from recorte.stores.sealing import DEFAULT_RANGE_BYTES, Seal
from recorte.workspace import materialize


def _build_parser() -> argparse.ArgumentParser:
    project = argparse.ArgumentParser(add_help=False)
    project.add_argument(
        "--root",
        default=".",
        help="the store, with config.json and the list in it (default: here)",
    )
    project.add_argument(
        "--sources", help="the folder with the source tables, as <table>.parquet"
    )
    project.add_argument(
        "--municipalities",
        nargs="+",
        default=(),
        metavar="CODE",
        help="used without a list file",
    )
    project.set_defaults(run=_run_project_command)

    parser = argparse.ArgumentParser(
        prog="recorte",
        description="Municipal extracts of labour and company microdata.",
    )
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(dest="command", required=True)
    extract = commands.add_parser(
        "extract", parents=[project], help="bring the store up to date"
    )
    extract.add_argument("job", nargs="?", default="all", choices=JOBS)
    extract.add_argument(
        "--dry-run",
        action="store_true",
        help="write only the plan: periods, cells and source bytes",
    )
    commands.add_parser(
        "validate", parents=[project], help="check and index the store's files"
    )
    export = commands.add_parser(
        "export",
        parents=[project],
        help="copy the cells out, for tools other than this one",
    )
    export.add_argument("target", help="a new folder")
    commands.add_parser(
        "verify", parents=[project], help="check a received export against its manifest"
    )
    commands.add_parser(
        "settings",
        parents=[project],
        help="check the settings and the list, and show them",
    )
    estimate = commands.add_parser(
        "estimate", parents=[project], help="show what each batch reads of the sources"
    )
    estimate.add_argument("job", nargs="?", default="all", choices=JOBS)

    mirror = commands.add_parser(
        "mirror",
        help="copy the sources by period and in key order, for faster extracts",
    )
    mirror.add_argument("sources", help="the folder with the source tables")
    mirror.add_argument(
        "target", help="the mirror, to be given as --sources from then on"
    )
    mirror.set_defaults(run=_run_mirror_command)
    fleet = commands.add_parser(
        "fleet", help="run the pending extracts of many stores into one pool"
    )
    fleet.add_argument("stores", help="the folder whose subfolders are the stores")
    fleet.add_argument("sources", help="the folder with the source tables, or a mirror")
    fleet.add_argument("pool", help="the folder of the pool")
    fleet.set_defaults(run=_run_fleet_command)
    seal = commands.add_parser(
        "seal", help="store the digests of the byte ranges of all files in a folder"
    )
    seal.add_argument("original")
    seal.add_argument("seal", help="a folder outside the original")
    seal.add_argument("--range-bytes", type=int, default=DEFAULT_RANGE_BYTES)
    seal.set_defaults(run=_run_seal_command)
    repair = commands.add_parser(
        "repair", help="name the damaged ranges of a replica, and mend a copy of it"
    )
    for name in ("seal", "replica", "original", "target"):
        repair.add_argument(name)
    repair.set_defaults(run=_run_repair_command)
    return parser


def _print_totals(df: DataFrame, count_col: str) -> None:
    totals = df.groupBy("tipo").agg(
        count("*").alias(count_col), F.sum("linhas").alias("linhas")
    )
    totals.orderBy("tipo").show(truncate=False)


def _require_valid_export(cells: DataFrame) -> None:
    _print_totals(cells.filter(col("status") == "ok"), "cells")
    if invalid := cells.filter(col("status") != "ok").orderBy("arquivo").collect():
        raise StoreError(
            "\n".join(
                [
                    "The export is damaged.",
                    *(f"{cell.status}: {cell.arquivo}" for cell in invalid),
                ]
            )
        )


def _run_project_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    project = Project.load(
        spark, arguments.root, arguments.sources, arguments.municipalities
    )
    if arguments.command == "settings":
        print(
            f"{project.cohort.size} municipalities in {project.cohort.batch_count} batches; {project.settings}"
        )
    elif arguments.command == "validate":
        _print_totals(project.validate(), "files")
    elif arguments.command == "export":
        _print_totals(
            export_store(
                project.store, project.cohort, project.settings, arguments.target
            ),
            "files",
        )
    elif arguments.command == "verify":
        _require_valid_export(materialize(verify_export(spark, arguments.root)))
    elif arguments.command == "estimate":
        project.estimate(arguments.job).orderBy(desc("bytes"), "tipo", "lote").show(
            truncate=False
        )
    elif arguments.dry_run:
        project.run(arguments.job, dry_run=True).show(truncate=False)
    else:
        _print_totals(project.run(arguments.job), "cells")


def _run_mirror_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parts = Mirror.update(Sources(spark, arguments.sources), arguments.target).parts()
    _print_totals(parts.withColumnRenamed("tabela", "tipo"), "files")


def _run_fleet_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    files = gathering.gather_files(spark, arguments.stores)
    stores = materialize(gathering.read_store_settings(files))
    sources = open_sources(spark, arguments.sources)
    existing_cells = filter_valid_file_names(files).select(
        "id_acervo", cell_path().alias("arquivo")
    )
    cells = extract_stores(sources, stores, existing_cells, Pool(spark, arguments.pool))
    cells.groupBy("tipo", "outcome").count().orderBy("tipo", "outcome").show(
        truncate=False
    )


def _run_seal_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    seal = Seal.create(
        FileFolder.at(spark, arguments.original), arguments.seal, arguments.range_bytes
    )
    print(f"{seal.files.count()} files sealed")


def _run_repair_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    seal = Seal(spark, arguments.seal)
    replica = FileFolder.at(spark, arguments.replica)
    corrupt_ranges = materialize(seal.damage(replica))
    corrupt_ranges.orderBy("arquivo", "range").show(truncate=False)
    seal.mend(
        replica,
        corrupt_ranges,
        FileFolder.at(spark, arguments.original),
        arguments.target,
    )
    print(f"{corrupt_ranges.count()} damaged range(s) mended")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Print the error and return 1 if the job rejects its input or fails a validation check."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("recorte").setLevel(logging.INFO)
    try:
        arguments.run(build_session(), arguments)
    except RecorteError as error:
        print(f"recorte: {error}", file=sys.stderr)
        return 1
    return 0
