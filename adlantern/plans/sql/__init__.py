"""DuckDB statements of what some queries return, over views named like the tables.

Each ``.sql`` file here states one query's result in plain SQL, including
the anchored deduplication as a recursive query. Tests compare the Spark jobs
with them on small tables.
"""

from __future__ import annotations

from importlib import resources


# Placeholders a query file may use, and the gap each one stands for.
_FRAGMENTS = {
    "{anchored_0}": ("_0", 0),
    "{anchored_30}": ("_30", 30),
    "{anchored_60}": ("_60", 60),
    "{anchored_300}": ("_300", 300),
    "{anchored_3600}": ("_3600", 3600),
    "{anchored_1d}": ("_1d", 86400),
}
_FRAGMENT_FILE = "anchored_fragment.sql"
_FEED_FILE = "feed_parse_fragment.sql"


def _fragment(folder, name: str) -> str:
    text = folder.joinpath(name).read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def expected_sql() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    folder = resources.files(__name__)
    fragment = _fragment(folder, _FRAGMENT_FILE)
    feed = _fragment(folder, _FEED_FILE)
    out = {}
    for item in folder.iterdir():
        if not item.name.endswith(".sql") or item.name in (_FRAGMENT_FILE, _FEED_FILE):
            continue
        text = item.read_text(encoding="utf-8").replace("{feed_parse}", feed)
        for token, (suffix, gap) in _FRAGMENTS.items():
            text = text.replace(token, fragment.replace("{s}", suffix).replace("{gap}", str(gap)))
        out[item.name[:-4]] = text
    return out
