"""Objects that a Python worker process keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

_HOLDER = "_tidecast_worker_objects"


def keep(name: tuple, build: Callable[[], object]) -> object:
    """The object kept under ``name`` in this process, built on first use.

    Spark reuses worker processes, but functions shipped by value arrive with new
    module globals for every task.  A module object in ``sys.modules`` outlives
    them, so a vocabulary is loaded once per worker and not once per task.
    """
    holder = sys.modules.setdefault(_HOLDER, types.ModuleType(_HOLDER))
    objects = holder.__dict__.setdefault("objects", {})
    if name not in objects:
        objects[name] = build()
    return objects[name]
