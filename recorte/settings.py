"""Extract settings and JSON config file parsing."""

import json
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from recorte.errors import SettingsError
from recorte.functions.periods import MONTHS, SNAPSHOTS, UNBOUNDED, YEARS, Bounds, Grain

SETTINGS_FILE = "config.json"
DEFAULT_LIST_FILE = "municipios.csv"
DEFAULT_BATCH_SIZE = 5


class CoverageMode(StrEnum):
    """How an extract handles a municipality with no records: fail, warn and continue, or skip the check."""

    STRICT = "strict"
    WARNING = "warning"
    OFF = "off"

    @classmethod
    def parse(cls, text: str) -> "CoverageMode":
        """Parse a mode from `text`, ignoring case and surrounding whitespace."""
        try:
            return cls(str(text).strip().lower())
        except ValueError:
            raise SettingsError(
                f"Unknown coverage mode {text!r}; choose from {', '.join(cls)}."
            ) from None


@dataclass(frozen=True)
class Settings:
    """Period bounds and run options for an extract. Municipalities and their batches are defined by a `Cohort`.

    `overwrite` rewrites every selected cell. `refresh` rewrites only the cells that are stale because of late-arriving,
    deleted or updated source rows. Detecting them requires reading both the selected cells and their source.
    """

    years: Bounds = UNBOUNDED
    months: Bounds = UNBOUNDED
    snapshots: Bounds = UNBOUNDED
    coverage: CoverageMode | str = CoverageMode.WARNING
    overwrite: bool = False
    refresh: bool = False
    estimate: bool = True

    def __post_init__(self):
        object.__setattr__(self, "coverage", CoverageMode.parse(self.coverage))

    def bounds(self, grain: Grain) -> Bounds:
        """Return the bounds for the given time grain."""
        return Bounds(
            *{YEARS: self.years, MONTHS: self.months, SNAPSHOTS: self.snapshots}[grain]
        )

    def as_json(self, batch_size: int) -> str:
        """Serialize these settings to the JSON format read by `SettingsFile`."""
        values = {"lote_tamanho": batch_size}
        for grain in (YEARS, MONTHS, SNAPSHOTS):
            values |= zip(grain.bound_names, self.bounds(grain), strict=True)
        values |= {
            "validacao_municipios": self.coverage,
            "sobrescrever": self.overwrite,
            "atualizar": self.refresh,
            "estimar_custo": self.estimate,
        }
        return json.dumps(values, indent=2) + "\n"


class SettingsFile:
    """A project's parsed JSON settings. Missing or null keys fall back to their defaults."""

    def __init__(self, text: str = "{}"):
        try:
            self._values = json.loads(text)
        except json.JSONDecodeError as error:
            raise SettingsError(f"The settings are not JSON: {error}") from None
        if not isinstance(self._values, dict):
            raise SettingsError("The settings must be a JSON object.")
        self.list_file = self._value("arquivo_municipios", str, DEFAULT_LIST_FILE)
        self.batch_size = self._value("lote_tamanho", int, DEFAULT_BATCH_SIZE)
        self.locations = self._value("fontes", dict, {})
        self.company_buckets = self._value("pasta_empresas", str, None)
        self.ledger = self._value("pasta_inventario", str, None)
        self.settings = Settings(
            years=self._bounds(YEARS, int),
            months=self._bounds(MONTHS, str),
            snapshots=self._bounds(SNAPSHOTS, str),
            coverage=self._value("validacao_municipios", str, Settings.coverage),
            overwrite=self._value("sobrescrever", bool, Settings.overwrite),
            refresh=self._value("atualizar", bool, Settings.refresh),
            estimate=self._value("estimar_custo", bool, Settings.estimate),
        )

    def _bounds(self, grain: Grain, expected_type: type) -> Bounds:
        return Bounds(
            *(self._value(key, expected_type, None) for key in grain.bound_names)
        )

    def _value(self, key: str, expected_type: type, default: Any) -> Any:
        value = self._values.get(key)
        if (
            expected_type is int
            and isinstance(value, str)
            and value.strip().isdecimal()
        ):
            return int(value)
        # Validate the type instead of coercing: the string "false" is truthy and would enable overwriting.
        if value is not None and type(value) is not expected_type:
            raise SettingsError(
                f"The setting {key} must be of type {expected_type.__name__}, not {value!r}."
            )
        return default if value is None else value
