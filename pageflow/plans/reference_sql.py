"""DuckDB SQL stating what several jobs return, used to test them.

Each statement lives in ``sql/<job name>.sql`` beside the plans and reads the
input tables as views under their own names. ``{sessions}`` stands for the
shared sessionization prefix, ``{typed}`` for typed raw rows and
``{typed_dates}`` for raw rows with parsed dates.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Placeholders for shared WITH prefixes.
PREFIXES = {"sessions": "_hit_sessions.sql", "day_sessions": "_day_sessions.sql", "typed": "_typed_raw.sql",
            "typed_dates": "_typed_dates.sql", "landing": "_landing_docs.sql",
            "incoming": "_cleaned_raw.sql", "newest_raw": "_newest_raw.sql", "specs": "_specs.sql"}


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    # Prefixes may themselves start with another prefix, so expand until none is left.
    changed = True
    while changed:
        changed = False
        for key, prefix in PREFIXES.items():
            if "{" + key + "}" in text:
                text = text.replace("{" + key + "}", (SQL_DIR / prefix).read_text())
                changed = True
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
