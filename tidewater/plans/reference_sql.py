"""DuckDB statements that state what the batch jobs return, used as test oracles.

Each ``sql/<name>.sql`` file runs over the stored tables registered as views
under their own names.  Files starting with ``_`` are shared fragments,
spliced in where ``{fragment}`` appears.
"""

from __future__ import annotations

from importlib import resources

_FRAGMENTS = ("daily_merge", "accepted_changes", "essential_report", "parsed_users")


def _read(name: str) -> str:
    return resources.files("tidewater.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete statement ``name`` with its fragments spliced in."""
    return splice(_read(name))


def splice(text: str) -> str:
    """Replace every ``{fragment}`` token in ``text`` with that fragment."""
    for frag in _FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            body = "\n".join(line for line in _read("_" + frag).splitlines()
                             if not line.startswith("--"))
            text = text.replace(token, body)
    return text


def available() -> list[str]:
    """Names of every complete statement."""
    folder = resources.files("tidewater.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
