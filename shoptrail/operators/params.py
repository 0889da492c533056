"""Validation of job and report parameters before any plan is built.

Parameters are checked in Python and only ever enter a plan as typed literals,
so a malformed or hostile value can neither reach SQL text nor run a job.
"""

from __future__ import annotations

import datetime as _dt
import re

_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def is_valid_day(text: object) -> bool:
    """True only for exactly 'yyyy-MM-dd' in ASCII digits naming a real calendar date."""
    if not isinstance(text, str) or not _DAY.fullmatch(text):
        return False
    try:
        _dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def require_day(text: object, name: str = "date") -> str:
    """Return the day unchanged, or raise ``ValueError`` when it is not a valid 'yyyy-MM-dd' date."""
    if not is_valid_day(text):
        raise ValueError(f"{name} must be a valid yyyy-MM-dd date, got {text!r}")
    return text


def require_positive(n: object, name: str = "top") -> int:
    """Return n as int when it is an integer >= 1 (not a bool), else raise ``ValueError``."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"{name} must be an integer >= 1, got {n!r}")
    return n
