"""Detector configuration read from the settings table.

The settings table holds one row per detector and feature and does not grow
with the data, so it is read to the driver once and used as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config


@dataclass(frozen=True)
class Detector:
    name: str
    weights: dict[str, float]
    threshold_second_check: float
    threshold_invalid: float
    min_samples: int
    fingerprint: str


def detectors(settings: DataFrame) -> dict[str, Detector]:
    """All detectors of a settings table, by name (at most a few dozen rows)."""
    rows = settings.select("detector", "feature", "weight", "threshold_second_check", "threshold_invalid",
                           "min_samples", "config_fingerprint").collect()
    out: dict[str, dict] = {}
    for r in rows:
        d = out.setdefault(r["detector"], {"weights": {}, "tsc": r["threshold_second_check"],
                                           "ti": r["threshold_invalid"], "min": r["min_samples"],
                                           "fp": r["config_fingerprint"]})
        d["weights"][r["feature"]] = r["weight"]
    return {k: Detector(k, v["weights"], v["tsc"], v["ti"], v["min"], v["fp"]) for k, v in sorted(out.items())}


def default_detector(name: str) -> Detector:
    tsc, ti = config.DEFAULT_THRESHOLDS[name]
    return Detector(name, dict(config.DEFAULT_WEIGHTS[name]), tsc, ti, 2, name)


def detector_names(settings: DataFrame) -> list[str]:
    return sorted(detectors(settings))


def names_column(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")


def thresholds(settings: DataFrame) -> DataFrame:
    """One row per detector: thresholds, sample minimum and fingerprint."""
    return settings.groupBy("detector").agg(
        F.max("threshold_second_check").alias("threshold_second_check"),
        F.max("threshold_invalid").alias("threshold_invalid"),
        F.max("min_samples").alias("min_samples"),
        F.max("config_fingerprint").alias("config_fingerprint"),
    )
