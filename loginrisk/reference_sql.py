"""Reference SQL (DuckDB dialect) stating what each query returns.

The ``.sql`` files beside the operators are written over the service's
table names plus a few shared relations (``parsed_lines``, ``sessions``,
``line_counts``, ``current_verdicts`` ...). ``reference_sql(name)`` inlines
the shared relations a file uses as CTEs, giving one statement over the raw
tables that the tests run in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent

# Shared relations: name -> (file, select wrapping the file's result).
_SHARED = {
    "parsed_lines": ("operators/parsed_lines.sql", None),
    "sessions_with_message": ("operators/sessions.sql", None),
    "sessions": (None, "SELECT * EXCLUDE (fm) FROM sessions_with_message"),
    "line_counts": ("operators/line_counts.sql", None),
    "current_verdicts": ("operators/current_verdicts.sql", None),
    "settings": (None, "SELECT detector, any_value(threshold_second_check) AS threshold_second_check, "
                       "any_value(threshold_invalid) AS threshold_invalid, any_value(min_samples) AS min_samples, "
                       "any_value(config_fingerprint) AS config_fingerprint FROM detector_settings GROUP BY detector"),
    "metric_rows": (None, "SELECT * FROM current_verdicts WHERE prediction IN ('valid', 'need_second_check', 'invalid')"),
    "confusion": ("operators/confusion_matrix.sql", None),
    "eligible": ("operators/eligible_sessions.sql", None),
    "session_features_rel": ("operators/session_features.sql", None),
    "user_consistency_rel": ("operators/user_consistency.sql", None),
    "pr_curve": ("operators/precision_recall_curve.sql", None),
    "user_f1": ("operators/user_weighted_f1.sql", None),
    "profiles_rel": ("operators/user_profiles.sql", None),
    "load_models_rel": ("operators/load_models.sql", None),
    "vocabulary": ("operators/category_vocabulary.sql", None),
    "scalers": ("operators/standardize.sql", None),
    "pending_actions": ("operators/pending_dedup.sql", None),
    "flag_sample": ("operators/sample_flagged_users.sql", None),
    "cluster_values": ("operators/cluster_values.sql", None),
    "kmeans_rows": ("operators/kmeans_assignment.sql", None),
    "series_data": ("operators/series_rows.sql", None),
    "series_layout_rel": ("operators/series_layout.sql", None),
}
_ORDER = list(_SHARED)


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


@lru_cache(maxsize=None)
def _relation(name: str) -> str:
    path, wrap = _SHARED[name]
    return wrap if path is None else _body((_ROOT / path).read_text())


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def compose(sql: str) -> str:
    """Prefix ``sql`` with CTEs for every shared relation it needs."""
    needed: list[str] = []

    def visit(text: str, own: str | None = None) -> None:
        for name in _ORDER:
            if name != own and name not in needed and _uses(text, name):
                visit(_relation(name), name)
                if name not in needed:
                    needed.append(name)

    visit(sql)
    needed.sort(key=_ORDER.index)
    if not needed:
        return sql
    ctes = ",\n".join(f"{n} AS (\n{_relation(n)}\n)" for n in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def reference_sql(name: str, folder: str = "operators") -> str:
    """Full DuckDB statement for the query ``name`` over the raw tables."""
    return compose(_body((_ROOT / folder / f"{name}.sql").read_text()))
