"""Model features, text patterns and detector defaults.

The feature order below is also the order in which weighted feature scores
are added, so totals are reproducible bit for bit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The seven model features, in summation order.
FEATURES = (
    "hour_of_timestamp",
    "phone_versions",
    "ios_sum",
    "android_sum",
    "is_denied",
    "session_duration",
    "location_or_ip",
)
NUMERIC_FEATURES = ("hour_of_timestamp", "ios_sum", "android_sum", "is_denied", "session_duration")
CATEGORICAL_FEATURES = ("phone_versions", "location_or_ip")

DETECTORS = ("iforest", "lof", "ocsvm")

# Verdict labels, from least to most risky, plus the two non-verdicts.
VALID = "valid"
SECOND_CHECK = "need_second_check"
INVALID = "invalid"
ERROR = "error"
NO_MODEL = "no_model"
VERDICTS = (VALID, SECOND_CHECK, INVALID)

# Log-message patterns (Java regex syntax); group 1 is the extracted value.
AUTH_PATTERN = r"auth\s+([A-Za-z0-9]+)"
PLACE_PATTERN = r"at (.*? \(\d{1,3}(?:\.\d{1,3}){3}\))"
IP_PATTERN = r"ip: (null|\d{1,3}(?:\.\d{1,3}){3})"
ANDROID_PATTERN = r"Android \d+; (.*?),"
IOS_PATTERN = r"iOS \d+(?:\.\d+)*;\s([^,)]+)"
OS_VERSION_IOS_PATTERN = r"(iOS [0-9]+(\.[0-9]+)*)"
OS_VERSION_ANDROID_PATTERN = r"(Android [0-9]+(\.[0-9]+)*)"
QUERY_LINE_MARKER = "I <query>"

# Default per-detector feature weights and verdict thresholds; the
# detector_settings table overrides them when it is given.
DEFAULT_WEIGHTS = {
    "iforest": {"hour_of_timestamp": 0.3, "phone_versions": 0.2, "ios_sum": 0.1, "android_sum": 0.1,
                "is_denied": 0.4, "session_duration": 0.2, "location_or_ip": 0.3},
    "lof": {"hour_of_timestamp": 0.2, "phone_versions": 0.2, "ios_sum": 0.1, "android_sum": 0.1,
            "is_denied": 0.2, "session_duration": 0.2, "location_or_ip": 0.3},
    "ocsvm": {"hour_of_timestamp": 0.2, "phone_versions": 0.2, "ios_sum": 0.1, "android_sum": 0.1,
              "is_denied": 0.2, "session_duration": 0.2, "location_or_ip": 0.3},
}
DEFAULT_THRESHOLDS = {  # (second check, invalid): totals at or below are flagged
    "iforest": (-0.2, -0.5),
    "lof": (-2.0, -3.0),
    "ocsvm": (-0.2, -0.5),
}


@dataclass(frozen=True)
class ForestParams:
    """Isolation forest settings."""

    n_estimators: int = 100
    max_samples: int = 256
    contamination: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class LofParams:
    """Local outlier factor settings: k = min(n_neighbors, n - 1)."""

    n_neighbors: int = 5
    score_floor: float = -6.0
    epsilon: float = 1e-10


@dataclass(frozen=True)
class SvmParams:
    """One-class SVM settings."""

    nu: float = 0.1
    kernel: str = "rbf"
    gamma: str | float = "scale"
    degree: int = 3
    coef0: float = 0.0
    tol: float = 1e-4


@dataclass(frozen=True)
class DetectorConfig:
    """Everything a detector run needs besides the data."""

    forest: ForestParams = field(default_factory=ForestParams)
    lof: LofParams = field(default_factory=LofParams)
    svm: SvmParams = field(default_factory=SvmParams)
    min_samples: int = 2
    holdout_seed: int = 42
    sample_seed: int = 42
