"""Parsing of the ``name=value`` arguments passed to a load."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from loadmark.errors import SettingsError
from loadmark.ledger.store import FULL

# Supported arguments and the regex each value must match.
ARGUMENT_PATTERNS = {
    "sdt": r"\d{4}-\d{2}-\d{2}",
    "edt": r"\d{4}-\d{2}-\d{2}",
    "config": r"F\d*",
    "project": r"[A-Za-z0-9_]+",
}


@dataclass(frozen=True)
class LoadRequest:
    """Parameters for a single run. Defaults to the job's next window.

    Attributes:
        load_type: Incremental or full; overrides the job's settings.
        start: Start date of a full load; defaults to the watermark.
        days: Window length; overrides the job's settings.
        end: Date whose midnight is the upper bound for the window.
    """

    load_type: str | None = None
    start: date | None = None
    days: int | None = None
    end: date | None = None
    project: str | None = None


NEXT_WINDOW = LoadRequest()


def parse_arguments(arguments: Iterable[str]) -> LoadRequest:
    """Read arguments such as ``sdt=2025-11-01 config=F45``, in any order.

    ``config=F`` asks for a full load from ``sdt`` on, of as many days as follow the F.
    """
    parsed: dict[str, str] = {}
    for argument in arguments:
        name, _, value = argument.partition("=")
        if name in parsed:
            raise SettingsError(f"argument {name} is given twice")
        if name not in ARGUMENT_PATTERNS:
            supported = ", ".join(f"{option}=..." for option in ARGUMENT_PATTERNS)
            raise SettingsError(f"unknown argument {argument!r}; known: {supported}")
        if not re.fullmatch(ARGUMENT_PATTERNS[name], value, re.ASCII):
            raise SettingsError(f"malformed argument {argument!r}")
        parsed[name] = value
    if ("sdt" in parsed) != ("config" in parsed):
        raise SettingsError("sdt and config must be given together")

    days = parsed.get("config", "").removeprefix(FULL)
    return LoadRequest(
        load_type=FULL if "config" in parsed else None,
        start=_parse_date(parsed.get("sdt")),
        days=int(days) if days else None,
        end=_parse_date(parsed.get("edt")),
        project=parsed.get("project"),
    )


def _parse_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat(text) if text else None
    except ValueError as error:
        raise SettingsError(f"{text} is not a real date") from error
