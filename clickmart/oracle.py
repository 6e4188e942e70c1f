"""DuckDB statements of what queries return, for testing the Spark jobs.

Each statement is kept as a ``.sql`` file beside the code it describes, and
reads the raw tables as views named after them (``web_events``,
``item_catalog``, ...). The shared intermediate relations (staged events and
the five fact tables) are their own files and are prepended as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_OPS = _HERE / "operators" / "sql"
_PLANS = _HERE / "plans" / "sql"

# CTE name -> file, in dependency order.
_BASE = (
    ("stg", _OPS / "staged_events.sql"),
    ("sessions", _OPS / "sessions.sql"),
    ("transactions", _OPS / "transactions.sql"),
    ("items", _OPS / "items.sql"),
    ("daily", _OPS / "daily_metrics.sql"),
)


def _body(path: Path) -> str:
    lines = [ln for ln in path.read_text().splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def base_ctes(staged_from: str = "web_events", suffix: str = "") -> list[str]:
    """The staged-event and fact-table CTEs, optionally over a filtered event relation.

    With ``suffix`` the CTEs are named ``stg<suffix>``, ``sessions<suffix>``
    and so on, so several slices of the events can be compared in one statement.
    """
    out = []
    for name, path in _BASE:
        body = _body(path)
        if name == "stg":
            body = body.replace("FROM web_events", f"FROM {staged_from}")
        else:
            for other, _ in _BASE:
                body = body.replace(f"FROM {other}\n", f"FROM {other}{suffix}\n").replace(
                    f"FROM {other}\nWHERE", f"FROM {other}{suffix}\nWHERE"
                )
            body = body.replace("FROM sessions GROUP", f"FROM sessions{suffix} GROUP").replace(
                "FROM transactions GROUP", f"FROM transactions{suffix} GROUP"
            )
        out.append(f"{name}{suffix} AS (\n{body}\n)")
    return out


def with_base(select: str, extra_ctes: list[str] | None = None) -> str:
    """Prefix a statement with the staged-event and fact-table CTEs it may use."""
    ctes = ",\n".join(base_ctes() + list(extra_ctes or []))
    return f"WITH {ctes}\n{select}"


def _file_query(path: Path) -> str:
    body = _body(path)
    if body[:15].upper() == "WITH RECURSIVE ":
        return "WITH RECURSIVE " + ",\n".join(base_ctes()) + ",\n" + body[15:]
    if body[:5].upper() == "WITH ":
        # The file's own CTEs follow the shared ones in one WITH list.
        return "WITH " + ",\n".join(base_ctes()) + ",\n" + body[5:]
    return with_base(body)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables."""
    out = {
        "stage_events": with_base("SELECT * EXCLUDE (items, export_date) FROM stg"),
        "build_sessions": with_base("SELECT * FROM sessions"),
        "build_transactions": with_base("SELECT * FROM transactions"),
        "build_items": with_base("SELECT * FROM items"),
        "build_funnel": with_base("SELECT * FROM funnel"),
        "build_daily_metrics": with_base("SELECT * FROM daily"),
    }
    for folder in (_OPS, _PLANS):
        for path in sorted(folder.glob("*.sql")):
            name = path.stem
            if any(path == p for _, p in _BASE):
                continue
            out[name] = _file_query(path)
    return out
