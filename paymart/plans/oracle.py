"""SQL statements of what the named queries return, for checking them.

Each ``sql/<name>.sql`` file states one query's result in plain SQL (DuckDB
dialect) over the tables registered as views under their own names, with the
documented default parameters.  Shared building blocks (eligible payments,
the conformed feeds, the daily metrics, upserts) are their own files and are
spliced in where a statement names them in braces; ``{block@a=b,c=d}``
splices a block with its table or CTE names ``a`` and ``c`` renamed, so one
block can run over the tables an earlier step produced.
"""

from __future__ import annotations

import re
from pathlib import Path

from paymart.functions.nulls import NULL_TOKENS

SQL_DIR = Path(__file__).parent / "sql"

BUILDING_BLOCKS = (
    "eligible_payments",
    "conformed_payment_feed",
    "conformed_rate_feed",
    "daily_metrics_all_days",
    "upserted_payments",
    "upserted_rates",
    "upserted_mart",
    "mart_after_daily_run",
    "mart_after_backfill",
)

# Queries whose statement is an exact answer.  The two approximate queries
# have a statement of the exact count they must stay within 5% of.
APPROXIMATE = ("approx_active_accounts", "approx_range_active_accounts")


REFERENCE = re.compile(r"\{(\w+)(?:@([\w=,]+))?\}")


def _expand(text: str, blocks: dict[str, str]) -> str:
    def splice(m: re.Match) -> str:
        name, renames = m.group(1), m.group(2)
        if name not in blocks:
            return m.group(0)
        body = _expand(blocks[name], blocks)
        for pair in (renames or "").split(","):
            if pair:
                old, new = pair.split("=")
                body = re.sub(rf"\b{old}\b", new, body)
        return body

    return REFERENCE.sub(splice, text)


def _render(text: str, blocks: dict[str, str]) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return _expand(text, blocks).replace("{null_tokens}", tokens)


def render(text: str) -> str:
    """Splice the building blocks into a statement's text."""
    blocks = {b: (SQL_DIR / f"{b}.sql").read_text() for b in BUILDING_BLOCKS}
    return _render(text, blocks)


def statement(name: str) -> str:
    return render((SQL_DIR / f"{name}.sql").read_text())


def statements(include_approximate: bool = False) -> dict[str, str]:
    """Every exact statement by query name."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        name = path.stem
        if name in BUILDING_BLOCKS or (name in APPROXIMATE and not include_approximate):
            continue
        out[name] = statement(name)
    return out
