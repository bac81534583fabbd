"""Naive, file-by-file Python reference implementations of the fleet jobs that read Parquet files."""

import hashlib
import io
import math
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

ANNUAL_FILE_PATTERN = r"rais_(?:vinculos|estabelecimentos)_lote(\d\d)_(\d{4})"
DATASET_FOLDERS = {
    "dados/processado/rais/vinculos": ("RAIS", "vinculos", ANNUAL_FILE_PATTERN),
    "dados/processado/rais/estabelecimentos": (
        "RAIS",
        "estabelecimentos",
        ANNUAL_FILE_PATTERN,
    ),
    "dados/processado/caged": (
        "Novo CAGED",
        "movimentacao",
        r"novo_caged_lote(\d\d)_(\d{4}_\d\d)",
    ),
    "dados/processado/cnpj": ("CNPJ", "snapshot", r"cnpj_lote(\d\d)_(\d{4}-\d\d-\d\d)"),
}


def _batch_by_code(store: dict) -> dict[str, int] | None:
    entries = [(entry or "").strip() for entry in store["lista_municipios"] or []]
    codes = sorted(set(entries) - {""}, key=entries.index)
    batch_size = 5 if store["lote_tamanho"] is None else store["lote_tamanho"]
    validation_mode = store["validacao_municipios"]
    if (
        not codes
        or batch_size < 1
        or not all(re.fullmatch("[0-9]{7}", code) for code in codes)
    ):
        return None
    if validation_mode is not None and validation_mode.strip().lower() not in (
        "strict",
        "warning",
        "off",
    ):
        return None
    return {
        code: math.ceil(position / batch_size) for position, code in enumerate(codes, 1)
    }


def _parse_candidate_file(row: dict) -> SimpleNamespace | None:
    folder, _, name = row["arquivo"].rpartition("/")
    if folder not in DATASET_FOLDERS or not name.endswith(".parquet"):
        return None
    base, tipo, pattern = DATASET_FOLDERS[folder]
    file = SimpleNamespace(
        **row, base=base, tipo=tipo, name=name, turn=list(DATASET_FOLDERS).index(folder)
    )
    file.lote, file.parquet, file.fault = None, None, "misnamed"
    if match := re.fullmatch(pattern + r"\.parquet", name, re.ASCII):
        file.lote, file.periodo = int(match[1]), match[2].replace("_", "-")
        try:
            file.parquet = pq.ParquetFile(io.BytesIO(file.conteudo))
            file.records = file.parquet.read().to_pylist()
            file.fault = None if file.records else "empty"
        except pa.ArrowInvalid:
            file.fault = "unreadable"
    return file


def _code(record: dict) -> str | None:
    code = record.get("id_municipio")
    return f"{code:07d}" if isinstance(code, int) else code


def _filename_period(file) -> tuple:
    if file.tipo == "snapshot":
        return None, None, file.periodo
    return (
        int(file.periodo[:4]),
        int(file.periodo[5:]) if file.tipo == "movimentacao" else None,
        None,
    )


def _record_period(file, record: dict) -> tuple:
    if file.tipo == "snapshot":
        return None, None, str(record.get("data"))
    return (
        record.get("ano"),
        record.get("mes") if file.tipo == "movimentacao" else None,
        None,
    )


def _period_label(file, record: dict) -> str | None:
    template = {"snapshot": "{data}", "movimentacao": "{ano:04d}-{mes:02d}"}.get(
        file.tipo, "{ano}"
    )
    has_period = all(
        record.get(name) is not None for name in re.findall(r"{(\w+)", template)
    )
    return template.format(**record) if has_period else None


class ReferenceFleet:
    """Reference implementation in which each public method produces the expected rows for the query of that name."""

    def __init__(self, folder: str):
        stores = pq.read_table(f"{folder}/acervos.parquet").to_pylist()
        self.batches = {store["id_acervo"]: _batch_by_code(store) for store in stores}
        files = filter(
            None,
            map(
                _parse_candidate_file,
                pq.read_table(f"{folder}/arquivos.parquet").to_pylist(),
            ),
        )
        self.files = sorted(files, key=lambda file: (file.turn, file.name))
        self.readable = [file for file in self.files if file.parquet]

    def _is_stray(self, file) -> bool:
        batches = self.batches.get(file.id_acervo)
        return (
            bool(batches)
            and file.lote is not None
            and file.lote not in batches.values()
        )

    def store_verdict(self):
        for store, batches in self.batches.items():
            store_files = [file for file in self.files if file.id_acervo == store]
            if not batches:
                yield store, "bad_settings", None, False
            elif invalid_files := [
                file for file in store_files if file.fault in ("unreadable", "empty")
            ]:
                yield store, f"{invalid_files[0].fault}_file", invalid_files[
                    0
                ].arquivo, False
            elif out_of_range_batches := sorted(
                {file.lote for file in store_files if self._is_stray(file)}
            ):
                yield store, "batch_range", "|".join(
                    map(str, out_of_range_batches)
                ), True
            elif misnamed_count := sum(
                file.fault == "misnamed" for file in store_files
            ):
                yield store, "misnamed", str(misnamed_count), True
            else:
                yield store, "ok", str(len(store_files)), True

    def validate_and_index(self):
        for store in (
            store for store, *_, is_indexed in self.store_verdict() if is_indexed
        ):
            for position, file in enumerate(
                (file for file in self.readable if file.id_acervo == store), 1
            ):
                names = (file.base, file.tipo, file.arquivo, file.name)
                counts = (
                    len(file.conteudo),
                    len(file.records),
                    file.parquet.num_row_groups,
                    len(file.parquet.schema),
                )
                digest = hashlib.sha256(file.conteudo).hexdigest()
                yield store, position, *names, *counts, digest, file.lote, *_filename_period(
                    file
                )

    def file_footer_stats(self):
        for file in self.readable:
            yield file.id_acervo, file.arquivo, len(
                file.records
            ), file.parquet.num_row_groups, len(file.parquet.schema)
        for file in self.files:
            if file.fault == "unreadable":
                yield file.id_acervo, file.arquivo, None, None, None

    def store_file_faults(self):
        for file in self.files:
            if file.fault or self._is_stray(file):
                yield file.id_acervo, file.arquivo, file.tipo, file.fault or "batch_range", file.lote

    def empty_file_gate(self):
        return [
            (file.id_acervo, file.arquivo)
            for file in self.files
            if file.fault == "empty"
        ]

    def store_schema_drift(self):
        type_counts = defaultdict(Counter)
        for file in self.readable:
            for column in file.parquet.schema:
                type_counts[file.tipo, column.path][column.physical_type] += 1
        file_counts = Counter(file.tipo for file in self.readable)
        for (tipo, name), counts in type_counts.items():
            for physical_type, count in counts.items():
                yield tipo, name, physical_type, count, file_counts[
                    tipo
                ] - counts.total(), len(counts) > 1

    def stored_codes(self):
        counts = Counter(
            (file.tipo, _code(record))
            for file in self.readable
            for record in file.records
        )
        return [(*key, count) for key, count in counts.items()]

    def misplaced_records(self):
        for file in self.readable:
            if batches := self.batches.get(file.id_acervo):
                wrong_batch = sum(
                    batches.get(_code(record)) != file.lote for record in file.records
                )
                wrong_period = sum(
                    _record_period(file, record) != _filename_period(file)
                    for record in file.records
                )
                if wrong_batch or wrong_period:
                    yield file.id_acervo, file.arquivo, len(
                        file.records
                    ), wrong_batch, wrong_period

    def consolidate_stores(self):
        latest = {}
        for file in sorted(
            self.readable,
            key=lambda file: (file.modificado_em, file.id_acervo, file.arquivo),
        ):
            for code, count in Counter(map(_code, file.records)).items():
                if code is not None:
                    latest[file.tipo, file.periodo, code] = (
                        file.id_acervo,
                        file.arquivo,
                        count,
                    )
        return [key + source for key, source in latest.items()]

    def rebatch_stores(self):
        latest, cells = {}, defaultdict(dict)
        for file in sorted(
            self.readable, key=lambda file: (file.modificado_em, file.arquivo)
        ):
            batches = self.batches.get(file.id_acervo) or {}
            for (code, period), count in Counter(
                (_code(row), _period_label(file, row)) for row in file.records
            ).items():
                if code in batches and period:
                    is_moved = (batches[code], period) != (file.lote, file.periodo)
                    latest[file.id_acervo, file.tipo, batches[code], period, code] = (
                        count,
                        count * is_moved,
                    )
        for (*cell, code), counts in latest.items():
            cells[tuple(cell)][code] = counts
        for (store, tipo, batch, period), code_counts in cells.items():
            missing = sorted(
                code
                for code, lote in self.batches[store].items()
                if lote == batch and code not in code_counts
            )
            yield store, tipo, batch, period, *map(
                sum, zip(*code_counts.values(), strict=True)
            ), "|".join(missing)

    def indexed_totals(self):
        for store, tipo in {(file.id_acervo, file.tipo) for file in self.files}:
            dataset_files = [
                file
                for file in self.files
                if (file.id_acervo, file.tipo) == (store, tipo)
            ]
            valid_files = [file for file in dataset_files if not file.fault]
            totals = sum(len(file.records) for file in valid_files), sum(
                len(file.conteudo) for file in valid_files
            )
            yield store, tipo, len(valid_files), len(dataset_files) - len(
                valid_files
            ), *totals
