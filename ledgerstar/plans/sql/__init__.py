"""DuckDB statements that state what each job returns, used to check the jobs.

``star_views.sql`` builds the gate, the valid ledger, the scored fact and the two
rollups as common table expressions; each ``<job>.sql`` continues it (or, for jobs
over the account snapshots, stands alone) with the job's own result.  They run
against DuckDB views named after the delivered feeds.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIXES = ("star_views.sql", "account_history_views.sql")


def statement(job: str) -> str | None:
    path = _HERE / f"{job}.sql"
    if not path.exists():
        return None
    body = path.read_text()
    first = body.splitlines()[0]
    used = [prefix for prefix in _PREFIXES if prefix in first]
    text = ""
    for i, prefix in enumerate(used):
        part = (_HERE / prefix).read_text()
        if i > 0:
            # continue the first WITH list instead of opening a second one
            head, _, rest = part.partition("WITH\n")
            part = head + ",\n" + rest
        text += part
    return text + body


def jobs_with_statements() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name not in _PREFIXES)
