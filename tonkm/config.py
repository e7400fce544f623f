"""Parameters of the freight index, its ingest checks and its bulletin.

Every threshold lives in one frozen dataclass so that a run is described by
one value that can be logged, compared and passed to executors.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class IndexConfig:
    """Thresholds of the corridor index.

    Boundaries follow the published method: a row is eligible when
    ``km >= min_km``; a corridor is light when its whole-history load is
    ``< min_density`` tonnes per trip; volatile when the sample deviation of its
    log changes is ``> max_volatility``; a robust score needs at least
    ``min_history`` earlier residuals.
    """

    vehicle_pattern: str = "Tractocam"
    min_km: float = 200.0
    top_n: int = 20
    min_density: float = 10.0
    max_volatility: float = 0.20
    mad_floor: float = 0.02
    min_history: int = 12
    z_scale: float = 0.6745
    # 'propagate': one missing earlier residual voids the corridor's later MAD
    # (and so its score); 'skip': missing residuals are ignored.
    gap_policy: str = "propagate"
    # The fixed note the index document carries under its detection key.
    detection_note: str = "puntajes en observación: se guardan y no generan alertas"

    def __post_init__(self) -> None:
        if self.gap_policy not in ("propagate", "skip"):
            raise ValueError(f"gap_policy must be 'propagate' or 'skip', not {self.gap_policy!r}")
        if self.top_n < 1:
            raise ValueError("top_n must be positive")


@dataclass(frozen=True)
class IngestConfig:
    """Checks a raw monthly workbook must pass before it becomes an extract."""

    file_pattern: str = r"^EstadisticasRNDC_(\d{6})\.xlsx$"
    audit_pattern: str = r"^EstadisticasRNDC_.*\.xlsx$"
    min_rows: int = 100_000
    max_unlabelled_share: float = 0.10


@dataclass(frozen=True)
class BulletinConfig:
    """Wording thresholds of the monthly bulletin, applied to rounded figures."""

    headline_min_trips: int = 500
    headline_min_density: float = 12.0
    highlight_pct: float = 8.0
    stable_pct: float = 3.0
    # A document written before densities were published counts as dense.
    absent_density: float = 99.0
    top_k: int = 5
    timezone: str = "America/Bogota"
